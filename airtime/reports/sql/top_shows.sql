SELECT channel_id, show_name,
       row_number() OVER (
           PARTITION BY channel_id ORDER BY sum(duration_minutes) DESC, show_name)::INT AS position,
       count(*) AS views, sum(duration_minutes)::BIGINT AS watch_minutes
FROM viewership_logs
WHERE channel_id IS NOT NULL AND show_name IS NOT NULL
GROUP BY channel_id, show_name
QUALIFY position <= 3
