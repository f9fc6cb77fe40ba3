-- Publishing trims the end of a line, which changes its last field unless that stays quoted.
WITH published AS (
    SELECT list_transform(fields, lambda f, i:
               if(i = len(fields) AND NOT regexp_matches(f, '[,"]'),
                  nullif(rtrim(f, ' ' || chr(9)), ''), f)) AS f
    FROM wire_lines
    WHERE folder = 'viewership_logs' AND position > 1 AND fields IS NOT NULL)
SELECT CASE WHEN regexp_full_match(f[7], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(f[7], '%Y-%m-%d %H:%M:%S')::DATE END AS view_date,
       f[9] AS region, count(*) AS views, count(DISTINCT f[2]) AS unique_viewers,
       sum(CASE WHEN regexp_full_match(f[8], ' *[+-]?\d+ *')
                THEN TRY_CAST(f[8] AS INT) END)::BIGINT AS watch_minutes
FROM published
GROUP BY ALL
