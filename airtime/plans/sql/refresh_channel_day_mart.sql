SELECT channel_id, timestamp::DATE AS date, count(*) AS views,
       count(DISTINCT user_id) AS unique_viewers, sum(duration_minutes)::BIGINT AS watch_minutes,
       sum(ad_revenue) AS ad_revenue
FROM (SELECT * FROM viewership_logs UNION ALL BY NAME SELECT * FROM sound_views)
WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
