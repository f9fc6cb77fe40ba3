SELECT message_id, store_id, store_email, '🚨 Inventory Alert' AS subject,
       concat_ws(chr(10), 'Store ID: ' || store_id, 'SKU: ' || sku_name || ' (' || sku_id || ')',
                 'Quantity: ' || quantity, 'Action Required: Restock immediately!') AS message
FROM parsed_messages
JOIN (SELECT store_id, min(store_email) AS store_email FROM store_manager GROUP BY ALL)
    USING (store_id)
WHERE flaw IS NULL
