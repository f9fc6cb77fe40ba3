WITH viewed AS (
    SELECT channel_id, timestamp::DATE AS date,
           sum(TRY_CAST(ad_revenue::VARCHAR AS DECIMAL(18, 2))) AS view_revenue
    FROM viewership_logs
    WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL)
SELECT channel_id, date, view_revenue, cents::DECIMAL(38, 2) AS booked_revenue,
       booked_revenue - view_revenue AS difference,
       CASE WHEN b.date IS NULL THEN 'views_only' WHEN v.date IS NULL THEN 'booked_only'
            ELSE 'both' END AS status
FROM viewed AS v FULL JOIN booked AS b USING (channel_id, date)
