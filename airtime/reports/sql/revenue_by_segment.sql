SELECT coalesce(p.age_group, 'Unknown') AS age_group, coalesce(p.gender, 'Unknown') AS gender,
       coalesce(p.subscription_type, 'Unknown') AS subscription_type,
       count(*) AS views, sum(ad_revenue) AS ad_revenue
FROM viewership_logs LEFT JOIN profiles AS p USING (user_id)
GROUP BY ALL
