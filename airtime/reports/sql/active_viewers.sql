WITH user_days AS (
    SELECT DISTINCT user_id, timestamp::DATE AS date,
           min(timestamp::DATE) OVER (PARTITION BY user_id) AS first_date
    FROM viewership_logs
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT d.date, count(*) FILTER (u.date = d.date) AS daily_viewers,
       count(DISTINCT user_id) FILTER (u.date > d.date - 7) AS weekly_viewers,
       count(DISTINCT user_id) AS monthly_viewers,
       count(*) FILTER (first_date = d.date) AS new_viewers,
       daily_viewers / monthly_viewers AS stickiness
FROM (SELECT DISTINCT date FROM user_days) AS d
JOIN user_days AS u ON u.date BETWEEN d.date - 27 AND d.date
GROUP BY d.date
