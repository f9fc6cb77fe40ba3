WITH shows AS (
    SELECT channel_id, timestamp::DATE AS date, show_name, sum(duration_minutes) AS minutes
    FROM viewership_logs
    WHERE show_name IS NOT NULL AND duration_minutes > 0
    GROUP BY ALL),
claims AS (
    SELECT channel_id, date, show_name, minutes, (cents::DECIMAL(38, 2) * 100)::HUGEINT AS amount,
           amount * coalesce(minutes, 1) AS claim,
           sum(coalesce(minutes, 1)) OVER (PARTITION BY channel_id, date) AS total
    FROM booked LEFT JOIN shows USING (channel_id, date)
    WHERE cents IS NOT NULL),
floored AS (
    SELECT *, (claim % total + total) % total AS dropped, (claim - dropped) // total AS whole
    FROM claims),
topped_up AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id, date ORDER BY dropped DESC, show_name)
              <= amount - sum(whole) OVER (PARTITION BY channel_id, date) AS gets_a_cent
    FROM floored)
SELECT channel_id, date, show_name, coalesce(minutes, 0)::BIGINT AS watch_minutes,
       ((whole + gets_a_cent::INT)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS allocated_revenue
FROM topped_up
