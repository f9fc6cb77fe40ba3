SELECT sequence_number, arrived_at, timestamp,
       max(timestamp) OVER (ORDER BY time_bucket(INTERVAL 10 SECOND, arrived_at)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
           AS stream_time,
       date_diff('second', timestamp, stream_time) AS seconds_behind
FROM sound_views
WHERE timestamp IS NOT NULL
QUALIFY seconds_behind > 4 * 3600
