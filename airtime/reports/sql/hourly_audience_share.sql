WITH hours AS (
    SELECT channel_id, date_trunc('second', timestamp) AS begins,
           date_trunc('second', ends) AS stops,
           unnest(range(date_trunc('hour', timestamp), date_trunc('second', ends), INTERVAL 1 HOUR))
               AS hour_start
    FROM playing_views
    WHERE channel_id IS NOT NULL),
watched AS (
    SELECT channel_id, hour_start,
           sum(date_diff('second', greatest(begins, hour_start),
                         least(stops, hour_start + INTERVAL 1 HOUR)))::BIGINT AS watch_seconds
    FROM hours
    GROUP BY ALL)
SELECT *, watch_seconds / 3600 AS average_audience,
       watch_seconds / sum(watch_seconds) OVER (PARTITION BY hour_start) AS share
FROM watched
