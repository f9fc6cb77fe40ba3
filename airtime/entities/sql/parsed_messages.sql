-- Each delivery with the fields of its body, and its flaw if it is not complete.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM inventory_messages),
fields AS (
    SELECT *,
           CASE WHEN json_type(doc, 'store_id') <> 'DOUBLE'
                     AND regexp_full_match(doc ->> 'store_id', ' *[+-]?\d+ *')
                THEN TRY_CAST(doc ->> 'store_id' AS BIGINT) END AS store_id,
           CASE WHEN json_type(doc, 'sku_id') = 'VARCHAR' THEN doc ->> 'sku_id' END AS sku_id,
           CASE WHEN json_type(doc, 'sku_name') = 'VARCHAR' THEN doc ->> 'sku_name' END AS sku_name,
           CASE WHEN json_type(doc, 'quantity') <> 'DOUBLE'
                     AND regexp_full_match(doc ->> 'quantity', ' *[+-]?\d+ *')
                THEN TRY_CAST(doc ->> 'quantity' AS INT) END AS quantity
    FROM objects)
SELECT * EXCLUDE (body, doc),
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN store_id IS NULL OR sku_id IS NULL OR sku_name IS NULL OR quantity IS NULL
                THEN 'incomplete' END AS flaw
FROM fields
