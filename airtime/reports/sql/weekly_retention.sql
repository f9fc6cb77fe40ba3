WITH user_weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', timestamp)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM viewership_logs
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(*) AS active_viewers, count(*) / cohort_size AS retention
FROM user_weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM user_weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size
