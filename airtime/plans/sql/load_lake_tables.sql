SELECT 'ad_revenue' AS table_name, * REPLACE (
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(date AS DATE) END AS date)
FROM daily_revenue
UNION ALL BY NAME
SELECT 'channel_metadata' AS table_name, * REPLACE (
    CASE WHEN regexp_full_match(launch_year, ' *[+-]?\d+ *') THEN TRY_CAST(launch_year AS INT) END
        AS launch_year)
FROM channel_metadata
UNION ALL BY NAME
SELECT 'demographics' AS table_name, * FROM profile_rows
