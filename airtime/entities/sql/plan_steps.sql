-- Each user's plan level at each of their timestamps, and the level before it.
SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY timestamp) AS level_before
FROM (SELECT user_id, timestamp,
             max(list_position(['Free', 'Basic', 'Premium'], subscription_type)) AS level
      FROM viewership_logs
      WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
        AND subscription_type IN ('Free', 'Basic', 'Premium')
      GROUP BY ALL)
