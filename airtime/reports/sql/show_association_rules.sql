WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS audience,
           count(DISTINCT user_id) OVER () AS users
    FROM (SELECT DISTINCT user_id, show_name AS title
          FROM viewership_logs
          WHERE user_id IS NOT NULL AND show_name IS NOT NULL)
    QUALIFY audience >= 5),
leads AS (
    SELECT *, count(*) OVER (PARTITION BY show_a, show_b) AS led
    FROM (SELECT user_id, title AS show_a, NULL AS show_b FROM members
          UNION ALL
          SELECT a.user_id, a.title, b.title
          FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.title < b.title)
    QUALIFY led >= 5)
SELECT show_a, show_b, title AS also_watches, count(*) AS viewers, count(*) / led AS confidence,
       confidence / (audience / users) AS lift
FROM leads JOIN members USING (user_id)
WHERE title <> show_a AND title IS DISTINCT FROM show_b
GROUP BY show_a, show_b, title, led, audience, users
HAVING viewers >= 5 AND 1000 * viewers >= users AND confidence >= 0.25
