-- The export's distinct rows with a readable date; cents is the amount rounded to two places.
SELECT DISTINCT channel_id, channel_name, TRY_CAST(date AS DATE) AS date, ad_revenue,
       TRY_CAST(ad_revenue::VARCHAR AS DECIMAL(18, 2)) AS cents
FROM daily_revenue AS raw
WHERE regexp_full_match(raw.date, '\d{4}-\d\d-\d\d') AND TRY_CAST(raw.date AS DATE) IS NOT NULL
