WITH both_sides AS (
    SELECT channel_id, duration_minutes FROM viewership_logs WHERE timestamp IS NOT NULL
    UNION ALL BY NAME
    SELECT channel_id, ad_revenue FROM booked)
SELECT genre, language, sum(duration_minutes)::BIGINT AS watch_minutes,
       sum(ad_revenue) AS booked_revenue,
       booked_revenue / nullif(watch_minutes, 0) AS revenue_per_minute
FROM both_sides LEFT JOIN channel_metadata USING (channel_id)
GROUP BY genre, language
