WITH states AS (
    SELECT channel_id, date,
           last(ad_revenue ORDER BY landed_at NULLS FIRST, delivery_id, line_no) AS amount_now,
           last(ad_revenue ORDER BY landed_at NULLS FIRST, delivery_id, line_no) FILTER (early)
               AS amount_then,
           bool_or(early) AS existed
    FROM (SELECT *, true AS early FROM booked
          UNION ALL BY NAME
          SELECT *, landed_at <= TIMESTAMP '2025-04-12 00:00:00' AS early FROM usable_lines)
    GROUP BY ALL)
SELECT date, count(*) FILTER (existed) AS rows_then, count(*) AS rows_now,
       sum(amount_then) AS revenue_then, sum(amount_now) AS revenue_now,
       count(*) FILTER (existed AND amount_then IS DISTINCT FROM amount_now) AS restated_rows
FROM states
GROUP BY ALL
