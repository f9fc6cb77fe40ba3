SELECT *
FROM profiles
JOIN (SELECT user_id, count(*) AS source_rows, count(DISTINCT r) AS variants
      FROM profile_rows AS r
      GROUP BY ALL) USING (user_id)
