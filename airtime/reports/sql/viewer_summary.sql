WITH counted AS (
    SELECT *, count(channel_id) OVER (PARTITION BY user_id, channel_id) AS channel_views,
           count(device) OVER (PARTITION BY user_id, device) AS device_views,
           timestamp::DATE - dense_rank() OVER (
               PARTITION BY user_id ORDER BY timestamp::DATE)::INT AS streak
    FROM viewership_logs
    WHERE user_id IS NOT NULL),
streaks AS (
    SELECT *, count(DISTINCT timestamp::DATE) OVER (PARTITION BY user_id, streak) AS streak_days
    FROM counted)
SELECT user_id, count(*) AS views, min(timestamp) AS first_view, max(timestamp) AS last_view,
       count(DISTINCT timestamp::DATE)::INT AS active_days, max(streak_days)::INT AS longest_streak,
       count(DISTINCT channel_id) AS channels, sum(duration_minutes)::BIGINT AS watch_minutes,
       avg(engagement_score) AS mean_engagement,
       first(channel_id ORDER BY channel_views DESC, channel_id) AS favourite_channel,
       first(device ORDER BY device_views DESC, device) AS favourite_device
FROM streaks
GROUP BY ALL
