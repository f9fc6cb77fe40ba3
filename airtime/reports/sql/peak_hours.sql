SELECT hour(timestamp)::INT AS hour_of_day, count(*) AS views,
       sum(duration_minutes)::BIGINT AS watch_minutes,
       rank() OVER (ORDER BY count(*) DESC)::INT AS views_rank
FROM viewership_logs
WHERE timestamp IS NOT NULL
GROUP BY hour_of_day
