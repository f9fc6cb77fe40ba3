WITH touches AS (
    SELECT v.channel_id, u.user_id, u.timestamp,
           1 / count(*) OVER (PARTITION BY u.user_id, u.timestamp) AS share
    FROM plan_steps AS u
    JOIN viewership_logs AS v ON v.user_id = u.user_id
        AND v.timestamp >= u.timestamp - INTERVAL 168 HOUR AND v.timestamp < u.timestamp
    WHERE u.level > u.level_before AND v.channel_id IS NOT NULL)
SELECT channel_id, count(DISTINCT (user_id, timestamp)) AS upgrades, sum(share) AS credit
FROM touches
GROUP BY ALL
