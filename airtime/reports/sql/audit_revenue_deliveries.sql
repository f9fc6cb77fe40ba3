WITH marked AS (
    SELECT *, coalesce(channel_id, '') = '' AS nameless, NOT nameless AND date IS NOT NULL AS usable,
           row_number() OVER (PARTITION BY delivery_id, channel_id, date) AS occurrence
    FROM delivery_lines)
SELECT delivery_id, count(*) AS lines, count(*) FILTER (nameless) AS missing_channel,
       count(*) - count(date) AS bad_date, count(*) - count(ad_revenue) AS bad_amount,
       count(*) FILTER (usable) AS usable_lines,
       count(*) FILTER (usable AND occurrence = 2) AS repeated_keys,
       missing_channel + bad_date + bad_amount + repeated_keys = 0 AS clean
FROM marked
GROUP BY delivery_id
