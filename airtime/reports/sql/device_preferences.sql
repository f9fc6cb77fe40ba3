SELECT device, platform, count(*) AS views,
       count(*) / sum(count(*)) OVER (PARTITION BY device) AS device_share
FROM viewership_logs
GROUP BY device, platform
