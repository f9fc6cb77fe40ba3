WITH edges AS (
    SELECT user_id, unnest([timestamp, ends]) AS instant, unnest([1, -1]) AS change
    FROM (SELECT DISTINCT * FROM playing_views WHERE user_id IS NOT NULL)),
levels AS (
    SELECT user_id, instant, (sum(sum(change)) OVER in_order)::BIGINT AS streams,
           epoch_us(lead(instant) OVER in_order) - epoch_us(instant) AS lasts
    FROM edges
    GROUP BY user_id, instant
    WINDOW in_order AS (PARTITION BY user_id ORDER BY instant))
SELECT user_id, max(streams) AS peak_streams,
       first(instant ORDER BY streams DESC, instant) AS peak_at,
       (sum(lasts) // 1000000)::BIGINT AS overlap_seconds
FROM levels
WHERE streams > 1
GROUP BY ALL
