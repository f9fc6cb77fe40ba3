SELECT arrived_at::DATE AS arrival_date, platform, count(*) AS views,
       count(*) FILTER (delay < 0) AS before_their_end, count(*) FILTER (delay > 60) AS over_a_minute,
       count(*) FILTER (delay > 3600) AS over_an_hour, max(delay) AS longest_seconds
FROM (SELECT *, epoch(arrived_at - timestamp) - 60.0 * duration_minutes AS delay
      FROM sound_views
      WHERE timestamp IS NOT NULL AND duration_minutes BETWEEN 1 AND 180)
GROUP BY ALL
