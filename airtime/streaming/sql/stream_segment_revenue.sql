SELECT timestamp::DATE AS date, coalesce(language, 'Unknown') AS language,
       coalesce(age_group, 'Unknown') AS age_group, count(*) AS views,
       sum(ads_watched)::BIGINT AS ads_watched, sum(ad_revenue) AS ad_revenue
FROM sound_views LEFT JOIN profiles USING (user_id) LEFT JOIN channel_metadata USING (channel_id)
WHERE timestamp IS NOT NULL
GROUP BY ALL
