WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY show_name) AS viewers
    FROM (SELECT DISTINCT show_name, user_id FROM viewership_logs WHERE user_id IS NOT NULL)
    QUALIFY viewers >= 5)
SELECT a.show_name AS show_a, b.show_name AS show_b, a.viewers AS viewers_a,
       b.viewers AS viewers_b, count(*) / (a.viewers + b.viewers - count(*)) AS similarity
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.show_name < b.show_name
GROUP BY show_a, show_b, viewers_a, viewers_b
HAVING similarity >= 0.3
