WITH reached AS (
    SELECT *, max(ends) OVER (PARTITION BY user_id ORDER BY timestamp
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM playing_views
    WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (timestamp >= latest_end + INTERVAL 30 MINUTE) OVER (
                  PARTITION BY user_id ORDER BY timestamp) AS visit
    FROM reached)
SELECT user_id, min(timestamp) AS visit_start, max(ends) AS visit_end, count(*) AS views,
       sum(duration_minutes)::BIGINT AS watch_minutes, count(DISTINCT channel_id) AS channels
FROM numbered
GROUP BY user_id, visit
