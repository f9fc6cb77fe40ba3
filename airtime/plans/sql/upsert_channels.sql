WITH uploaded AS (
    SELECT f['channel_id'] AS channel_id, f['channel_name'] AS channel_name, f['genre'] AS genre,
           f['language'] AS language, f['launch_year'] AS launch_year,
           CASE lower(f['is_hd']) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_hd,
           CASE WHEN regexp_full_match(f['updated_at'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(f['updated_at'], '%Y-%m-%d %H:%M:%S') END AS updated_at,
           file_id
    FROM (SELECT *, map(header, fields) AS f
          FROM regular_lines
          WHERE folder = 'channel_metadata' AND position > 1)
    WHERE channel_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY channel_id
        ORDER BY updated_at DESC, landed_at DESC, file_id DESC, position DESC) = 1)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(launch_year, ' *[+-]?\d+ *') THEN TRY_CAST(launch_year AS INT) END
        AS launch_year)
FROM (SELECT * FROM uploaded
      UNION ALL BY NAME
      SELECT * FROM channel_metadata ANTI JOIN uploaded USING (channel_id))
