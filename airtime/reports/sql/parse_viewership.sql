SELECT sequence_number, session_id, user_id, channel_id, channel_name, show_name, genre, timestamp,
       duration_minutes, region, subscription_type, device, platform, is_live, ads_watched,
       ad_revenue, engagement_score, buffer_count, completion_percentage, flaw,
       if(flaw = 'bad_value', unreadable, NULL) AS bad_column
FROM typed_lines
WHERE sequence_number IS NOT NULL
