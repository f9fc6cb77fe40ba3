WITH respelled AS (
    SELECT sequence_number, list_transform(fields[1:18], lambda v, i: CASE i
               WHEN 7 THEN regexp_replace(v, '^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)$', '\3-\2-\1 \4:00')
               WHEN 8 THEN regexp_replace(v, '^(\d+)m$', '\1')
               WHEN 15 THEN regexp_replace(
                   regexp_replace(v, '^₹', ''), '^(\d{1,3}),(\d{3}\.\d+)$', '\1\2')
               ELSE v END) AS f, fields[19] AS trailer
    FROM typed_lines
    WHERE sequence_number IS NOT NULL AND flaw IS NOT NULL
      AND (len(fields) = 18 OR len(fields) = 19 AND regexp_full_match(fields[19], 'v\d+')))
SELECT sequence_number,
       array_to_string(list_transform(f, lambda v: coalesce(
           if(regexp_matches(v, '[,"]'), '"' || replace(v, '"', '""') || '"', v), '')), ',') AS payload,
       trailer
FROM respelled
WHERE list_bool_and(list_transform(f, lambda v, i: CASE
    WHEN v IS NULL THEN true
    WHEN i = 7 THEN regexp_full_match(v, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    WHEN i IN (8, 14, 17) THEN regexp_full_match(v, ' *[+-]?\d+ *') AND TRY_CAST(v AS INT) IS NOT NULL
    WHEN i = 13 THEN lower(v) IN ('true', 'false')
    WHEN i IN (15, 16, 18) THEN regexp_full_match(v, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        AND coalesce(isfinite(TRY_CAST(v AS DOUBLE)), false)
    ELSE true END))
