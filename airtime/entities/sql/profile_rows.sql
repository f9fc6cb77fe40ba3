-- Demographics under their real names, without header lines.
SELECT col0 AS user_id, col1 AS gender, col2 AS age_group, col3 AS region, col4 AS subscription_type
FROM demographics
WHERE [col0, col1, col2, col3, col4]
      IS DISTINCT FROM ['user_id', 'gender', 'age_group', 'region', 'subscription_type']
