WITH cells AS (
    SELECT folder, position, unnest(header) AS column_name,
           unnest(if(position > 1, fields, NULL)) AS v
    FROM regular_lines)
SELECT folder, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) = count(TRY_CAST(v AS BIGINT)) FILTER (
                regexp_full_match(v, ' *[+-]?\d+ *')) THEN 'bigint'
            WHEN count(v) = count(*) FILTER (isfinite(TRY_CAST(v AS DOUBLE))
                AND regexp_full_match(v, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')) THEN 'double'
            WHEN count(v) = count(*) FILTER (lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN count(v) = count(TRY_CAST(v AS DATE)) FILTER (
                regexp_full_match(v, '\d{4}-\d\d-\d\d')) THEN 'date'
            WHEN count(v) = count(try_strptime(v, '%Y-%m-%d %H:%M:%S')) FILTER (
                regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (position = 1) AS files, count(v) AS filled_values
FROM cells
GROUP BY folder, column_name
