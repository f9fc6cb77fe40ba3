SELECT message_id, coalesce(flaw, 'unknown_store') AS reason,
       if(flaw IS NULL, m.store_id, NULL) AS store_id, count(*) AS deliveries
FROM parsed_messages AS m
WHERE flaw IS NOT NULL OR NOT EXISTS (SELECT * FROM store_manager AS s WHERE s.store_id = m.store_id)
GROUP BY ALL
