-- Delivery lines with their date and amount typed, null where unreadable.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '\d\d-\d\d-\d{4}') THEN try_strptime(date, '%d-%m-%Y')::DATE
         WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(date AS DATE) END AS date,
    CASE WHEN regexp_full_match(ad_revenue, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
              AND isfinite(TRY_CAST(ad_revenue AS DOUBLE))
         THEN TRY_CAST(ad_revenue AS DOUBLE) END AS ad_revenue)
FROM revenue_deliveries
