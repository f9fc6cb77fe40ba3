SELECT date_trunc('hour', timestamp) AS hour_start, region, count(*) AS views,
       count(DISTINCT user_id) AS unique_viewers, sum(duration_minutes)::BIGINT AS watch_minutes
FROM sound_views
WHERE timestamp IS NOT NULL
GROUP BY ALL
