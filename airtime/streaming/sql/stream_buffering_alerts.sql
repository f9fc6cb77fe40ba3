SELECT region, date_trunc('hour', timestamp) AS hour_start, count(*) AS views,
       count(*) FILTER (buffer_count >= 2) AS stalled_views, stalled_views / views AS stalled_share
FROM viewership_logs
WHERE region IS NOT NULL AND timestamp IS NOT NULL AND buffer_count IS NOT NULL
GROUP BY region, hour_start
HAVING views >= 5 AND stalled_share > 0.5
