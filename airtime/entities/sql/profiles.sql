-- Each user's first row.
SELECT *
FROM profile_rows
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY gender, age_group, region, subscription_type) = 1
