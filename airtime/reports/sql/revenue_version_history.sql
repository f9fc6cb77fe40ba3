WITH changes AS (
    SELECT *, row_number() OVER in_order AS entry
    FROM (SELECT * FROM booked UNION ALL BY NAME SELECT * FROM usable_lines)
    WINDOW in_order AS (
        PARTITION BY channel_id, date ORDER BY landed_at NULLS FIRST, delivery_id, line_no)
    QUALIFY entry = 1 OR ad_revenue IS DISTINCT FROM lag(ad_revenue) OVER in_order)
SELECT channel_id, date, (row_number() OVER by_entry)::INT AS version, ad_revenue,
       landed_at AS valid_from, lead(landed_at) OVER by_entry AS valid_to
FROM changes
WINDOW by_entry AS (PARTITION BY channel_id, date ORDER BY entry)
