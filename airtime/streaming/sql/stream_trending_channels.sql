SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, channel_id)::INT
           AS position,
       channel_id, count(*) AS views
FROM (SELECT channel_id, time_bucket(INTERVAL 15 MINUTE, timestamp)
                 - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM viewership_logs
      WHERE channel_id IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY window_start, channel_id
QUALIFY position <= 3
