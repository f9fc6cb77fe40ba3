SELECT sequence_number, len(p)::INT AS pieces, p[5] AS show_name,
       CASE WHEN regexp_full_match(p[8], ' *[+-]?\d+ *') THEN TRY_CAST(p[8] AS INT) END
           AS duration_minutes,
       p[9] AS region,
       CASE WHEN regexp_full_match(p[18], ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(p[18] AS DOUBLE))
            THEN TRY_CAST(p[18] AS DOUBLE) END AS completion_percentage,
       len(p) <> 18 AS misaligned
FROM (SELECT sequence_number, string_split(try(decode(data)), ',') AS p FROM viewership_records)
WHERE p IS NOT NULL
