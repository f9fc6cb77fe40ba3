SELECT genre, is_live, count(*) AS views, avg(engagement_score) AS mean_engagement,
       avg(completion_percentage) AS mean_completion, avg(buffer_count) AS mean_buffers,
       count(*) FILTER (completion_percentage >= 90) / count(*) AS completed_share
FROM viewership_logs
GROUP BY ALL
