SELECT grouping(region, device, subscription_type, genre)::INT AS rolled_up,
       region, device, subscription_type, genre, count(*) AS views,
       count(DISTINCT user_id) AS unique_viewers, sum(duration_minutes)::BIGINT AS watch_minutes,
       sum(ad_revenue) AS ad_revenue
FROM viewership_logs
GROUP BY CUBE (region, device, subscription_type, genre)
HAVING count(*) > 0
