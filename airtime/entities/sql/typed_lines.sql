-- Wire lines read as views, with the first flaw of each.
WITH readings AS (
    SELECT *,
           list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(f, ' *[+-]?\d+ *') THEN TRY_CAST(f AS INT) END) AS ints,
           list_transform(fields, lambda f:
               CASE WHEN regexp_full_match(f, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                         AND isfinite(TRY_CAST(f AS DOUBLE))
                    THEN TRY_CAST(f AS DOUBLE) END) AS numbers
    FROM wire_lines),
named AS (
    SELECT *, fields[1] AS session_id, fields[2] AS user_id, fields[3] AS channel_id,
           fields[4] AS channel_name, fields[5] AS show_name, fields[6] AS genre,
           CASE WHEN regexp_full_match(fields[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(fields[7], '%Y-%m-%d %H:%M:%S') END AS timestamp,
           ints[8] AS duration_minutes, fields[9] AS region, fields[10] AS subscription_type,
           fields[11] AS device, fields[12] AS platform,
           CASE lower(fields[13]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_live,
           ints[14] AS ads_watched, numbers[15] AS ad_revenue, numbers[16] AS engagement_score,
           ints[17] AS buffer_count, numbers[18] AS completion_percentage
    FROM readings)
SELECT *,
       CASE WHEN fields[7] IS NOT NULL AND timestamp IS NULL THEN 'timestamp'
            WHEN fields[8] IS NOT NULL AND duration_minutes IS NULL THEN 'duration_minutes'
            WHEN fields[13] IS NOT NULL AND is_live IS NULL THEN 'is_live'
            WHEN fields[14] IS NOT NULL AND ads_watched IS NULL THEN 'ads_watched'
            WHEN fields[15] IS NOT NULL AND ad_revenue IS NULL THEN 'ad_revenue'
            WHEN fields[16] IS NOT NULL AND engagement_score IS NULL THEN 'engagement_score'
            WHEN fields[17] IS NOT NULL AND buffer_count IS NULL THEN 'buffer_count'
            WHEN fields[18] IS NOT NULL AND completion_percentage IS NULL
                THEN 'completion_percentage'
       END AS unreadable,
       CASE WHEN line IS NULL THEN 'bad_encoding'
            WHEN fields IS NULL THEN 'broken_csv'
            WHEN len(fields) <> 18 THEN 'field_count'
            WHEN fields = ['session_id', 'user_id', 'channel_id', 'channel_name', 'show_name',
                           'genre', 'timestamp', 'duration_minutes', 'region', 'subscription_type',
                           'device', 'platform', 'is_live', 'ads_watched', 'ad_revenue',
                           'engagement_score', 'buffer_count', 'completion_percentage']
                THEN 'header'
            WHEN unreadable IS NOT NULL THEN 'bad_value'
       END AS flaw
FROM named
