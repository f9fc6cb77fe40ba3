WITH steps AS (
    SELECT *, lag(channel_id) OVER in_order AS from_channel, lag(ends) OVER in_order AS left_at
    FROM playing_views
    WHERE user_id IS NOT NULL AND channel_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, channel_id, duration_minutes))
SELECT from_channel, channel_id AS to_channel, count(*) AS switches,
       count(DISTINCT user_id) AS viewers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM steps
WHERE from_channel <> channel_id AND timestamp <= left_at + INTERVAL 30 MINUTE
GROUP BY from_channel, to_channel
