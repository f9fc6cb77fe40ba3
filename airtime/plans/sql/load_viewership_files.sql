SELECT file_id, session_id, user_id, channel_id, channel_name, show_name, genre, timestamp,
       duration_minutes, region, subscription_type, device, platform, is_live, ads_watched,
       ad_revenue, engagement_score, buffer_count, completion_percentage
FROM typed_lines
WHERE folder = 'viewership_logs' AND position > 1 AND flaw IS NULL
