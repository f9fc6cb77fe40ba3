SELECT session_id, v.user_id, v.channel_id, show_name, timestamp, duration_minutes, ad_revenue,
       timestamp::DATE AS view_date, gender, age_group, p.region AS home_region,
       c.genre AS channel_genre, language, p.user_id IS NOT NULL AS has_profile,
       c.channel_id IS NOT NULL AS has_channel
FROM viewership_logs AS v
LEFT JOIN profiles AS p USING (user_id)
LEFT JOIN channel_metadata AS c USING (channel_id)
