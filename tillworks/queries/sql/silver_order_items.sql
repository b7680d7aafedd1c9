SELECT record_id, batch_no, order_item_id, order_id, product_id, quantity,
       CAST(unit_price AS DOUBLE) AS unit_price, CAST(line_total AS DOUBLE) AS line_total
FROM accepted_items
