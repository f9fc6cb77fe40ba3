WITH ranked AS (
    SELECT channel_id, sum(cents) AS booked_revenue, row_number() OVER in_order AS position,
           sum(sum(cents)) OVER in_order AS so_far, sum(sum(cents)) OVER () AS total
    FROM booked
    GROUP BY channel_id
    HAVING sum(cents) > 0
    WINDOW in_order AS (ORDER BY sum(cents) DESC, channel_id))
SELECT channel_id, booked_revenue, position, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - booked_revenue) < 80 * total THEN 'A'
            WHEN 100 * (so_far - booked_revenue) < 95 * total THEN 'B' ELSE 'C' END AS tier
FROM ranked
