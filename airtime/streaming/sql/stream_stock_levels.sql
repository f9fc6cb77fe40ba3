SELECT store_id, sku_id, last(sku_name ORDER BY sent_at, message_id) AS sku_name,
       last(quantity ORDER BY sent_at, message_id) AS quantity, max(sent_at) AS last_sent_at,
       min(quantity) AS lowest_quantity, count(DISTINCT message_id) AS messages
FROM parsed_messages
WHERE flaw IS NULL
GROUP BY ALL
