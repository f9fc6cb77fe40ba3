-- A peak begins when a view starts or at midnight.
WITH instants AS (
    SELECT channel_id, timestamp AS instant FROM playing_views
    UNION
    SELECT channel_id, ends::DATE::TIMESTAMP FROM playing_views)
SELECT i.channel_id, instant::DATE AS date, count(*) AS peak_streams, instant AS peak_at
FROM instants AS i
JOIN playing_views AS v ON v.channel_id = i.channel_id AND v.timestamp <= instant AND instant < ends
GROUP BY i.channel_id, instant
QUALIFY row_number() OVER (PARTITION BY i.channel_id, date ORDER BY count(*) DESC, instant) = 1
