-- Every two channels that share a viewer.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS viewers
    FROM (SELECT DISTINCT channel_id, user_id FROM viewership_logs WHERE user_id IS NOT NULL))
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, a.viewers AS viewers_a,
       b.viewers AS viewers_b, count(*) AS shared_viewers
FROM members AS a JOIN members AS b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY ALL
