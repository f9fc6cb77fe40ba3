SELECT device, platform, count(*) AS views, avg((buffer_count > 0)::INT) AS stalled_share,
       median(completion_percentage) AS median_completion,
       CASE WHEN count(DISTINCT buffer_count) > 1
            THEN regr_slope(completion_percentage, buffer_count) END AS completion_per_stall,
       CASE WHEN count(DISTINCT buffer_count) > 1 AND count(DISTINCT completion_percentage) > 1
            THEN corr(completion_percentage, buffer_count) END AS correlation
FROM viewership_logs
WHERE buffer_count BETWEEN 0 AND 3 AND completion_percentage BETWEEN 20 AND 100
GROUP BY ALL
