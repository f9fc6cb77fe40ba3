WITH expected AS (
    SELECT channel_id,
           unnest((SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) FROM booked))::DATE
               AS date
    FROM channel_metadata),
missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY channel_id ORDER BY date)::INT AS run
    FROM expected
    ANTI JOIN (SELECT * FROM booked WHERE ad_revenue IS NOT NULL) USING (channel_id, date))
SELECT channel_id, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days
FROM missing
GROUP BY channel_id, run
