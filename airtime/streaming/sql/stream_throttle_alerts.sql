WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku_id ORDER BY sent_at, message_id) AS turn
    FROM (SELECT DISTINCT * FROM parsed_messages SEMI JOIN store_manager USING (store_id)
          WHERE flaw IS NULL)),
walk AS (
    SELECT *, sent_at AS alerted_at FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*, if(q.sent_at >= w.alerted_at + INTERVAL 60 MINUTE, q.sent_at, w.alerted_at)
    FROM walk AS w
    JOIN queue AS q ON q.store_id = w.store_id AND q.sku_id = w.sku_id AND q.turn = w.turn + 1)
SELECT arg_min(message_id, turn) AS message_id, store_id, sku_id, alerted_at AS sent_at,
       arg_min(quantity, turn) AS quantity, count(*) - 1 AS held_back
FROM walk
GROUP BY store_id, sku_id, alerted_at
