SELECT date_trunc('week', date)::DATE AS week_start, genre, count(DISTINCT channel_id) AS channels,
       count(*) AS channel_days, sum(ad_revenue) AS booked_revenue
FROM merged_revenue LEFT JOIN channel_metadata USING (channel_id)
GROUP BY ALL
