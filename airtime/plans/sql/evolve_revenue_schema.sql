SELECT file_id, f['channel_id'] AS channel_id, f['channel_name'] AS channel_name,
       CASE WHEN regexp_full_match(f['date'], '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(f['date'] AS DATE) END AS date,
       CASE WHEN regexp_full_match(f['ad_revenue'], ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(f['ad_revenue'] AS DOUBLE))
            THEN TRY_CAST(f['ad_revenue'] AS DOUBLE) END AS ad_revenue,
       f['currency'] AS currency,
       CASE WHEN regexp_full_match(f['impressions'], ' *[+-]?\d+ *')
            THEN TRY_CAST(f['impressions'] AS BIGINT) END AS impressions
FROM (SELECT file_id, map(header, fields) AS f
      FROM regular_lines
      WHERE folder = 'ad_revenue' AND position > 1)
