WITH uploaded AS (
    SELECT f['user_id'] AS user_id, f['gender'] AS gender, f['age_group'] AS age_group,
           f['region'] AS region, f['subscription_type'] AS subscription_type, file_id
    FROM (SELECT *, map(header, fields) AS f
          FROM regular_lines
          WHERE folder = 'demographics' AND position > 1)
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY landed_at DESC, file_id DESC, position DESC) = 1)
SELECT * FROM uploaded
UNION ALL BY NAME
SELECT * FROM profiles ANTI JOIN uploaded USING (user_id)
