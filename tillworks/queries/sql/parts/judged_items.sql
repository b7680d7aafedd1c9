SELECT *,
       CASE WHEN '' IN (coalesce(order_item_id, ''), coalesce(order_id, ''), coalesce(product_id, '')) THEN 'missing_key'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
            WHEN unit_price IS NULL OR unit_price < 0 THEN 'invalid_unit_price' END AS _validation_error
FROM (
    SELECT record_id, batch_no, landed_at, trim(order_item_id, ' ') AS order_item_id,
           trim(order_id, ' ') AS order_id, trim(product_id, ' ') AS product_id, quantity,
           TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 2)) AS unit_price,
           TRY_CAST(CAST(line_total AS VARCHAR) AS DECIMAL(18, 2)) AS line_total
    FROM raw_order_items)
