SELECT *, watch_minutes / sum(watch_minutes) OVER (PARTITION BY age_group, gender) AS segment_share,
       100 * segment_share * sum(watch_minutes) OVER ()
           / sum(watch_minutes) OVER (PARTITION BY genre) AS affinity_index
FROM (SELECT coalesce(age_group, 'Unknown') AS age_group, coalesce(gender, 'Unknown') AS gender,
             genre, sum(duration_minutes)::BIGINT AS watch_minutes
      FROM viewership_logs LEFT JOIN profiles USING (user_id)
      WHERE genre IS NOT NULL AND duration_minutes > 0
      GROUP BY ALL)
