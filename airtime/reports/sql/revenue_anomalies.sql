WITH centred AS (
    SELECT *, median(cents::DECIMAL(30, 6)) OVER (PARTITION BY channel_id) AS centre
    FROM booked
    WHERE cents IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY channel_id) >= 7),
spread AS (
    SELECT *, median(abs(cents - centre)) OVER (PARTITION BY channel_id) AS deviation FROM centred)
SELECT channel_id, date, cents AS ad_revenue, centre::DOUBLE AS median_revenue,
       deviation::DOUBLE AS median_deviation, if(cents > centre, 'high', 'low') AS direction
FROM spread
WHERE abs(cents - centre) > 5 * deviation
