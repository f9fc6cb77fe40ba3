SELECT channel_id,
       row_number() OVER (ORDER BY sum(duration_minutes) DESC, channel_id)::INT AS position,
       count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
       sum(duration_minutes)::BIGINT AS watch_minutes, sum(ad_revenue) AS ad_revenue
FROM viewership_logs
WHERE channel_id IS NOT NULL
GROUP BY channel_id
QUALIFY position <= 10
