SELECT channel_id, date_trunc('month', date)::DATE AS month_start,
       first(merged_revenue.channel_name ORDER BY date DESC) AS channel_name, language,
       count(*) AS days,
       sum(TRY_CAST(ad_revenue::VARCHAR AS DECIMAL(18, 2)))::DECIMAL(38, 2) AS booked_revenue
FROM merged_revenue LEFT JOIN channel_metadata USING (channel_id)
GROUP BY channel_id, month_start, language
