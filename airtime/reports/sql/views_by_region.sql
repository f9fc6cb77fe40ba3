SELECT region, count(*) AS views FROM viewership_logs GROUP BY ALL
