SELECT session_id, count(*) AS views, count(DISTINCT v) AS distinct_views,
       count(DISTINCT user_id) AS users,
       CASE distinct_views WHEN 1 THEN 'resend' WHEN views THEN 'collision' ELSE 'both' END AS kind
FROM viewership_logs AS v
WHERE session_id <> ''
GROUP BY session_id
HAVING count(*) > 1
