SELECT *, watch_minutes - lag(watch_minutes) OVER (PARTITION BY age_group ORDER BY date)
           AS minutes_change
FROM (SELECT timestamp::DATE AS date, coalesce(age_group, 'Unknown') AS age_group,
             count(DISTINCT user_id) AS unique_viewers,
             sum(duration_minutes)::BIGINT AS watch_minutes
      FROM viewership_logs LEFT JOIN profiles USING (user_id)
      WHERE timestamp IS NOT NULL
      GROUP BY ALL)
