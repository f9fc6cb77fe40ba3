SELECT user_id, timestamp AS valid_from,
       lead(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp) AS valid_to,
       ['Free', 'Basic', 'Premium'][level] AS subscription_type,
       CASE WHEN level > level_before THEN 'upgrade' WHEN level < level_before THEN 'downgrade'
            ELSE 'first' END AS movement
FROM plan_steps
WHERE level IS DISTINCT FROM level_before
