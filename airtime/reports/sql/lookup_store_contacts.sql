SELECT store_id, store_email
FROM store_manager
WHERE store_id = (SELECT min(store_id) FROM store_manager)
