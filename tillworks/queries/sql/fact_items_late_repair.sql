SELECT order_item_id, order_id, product_id, customer_id, order_date, status, product_name, category,
       coalesce(order_batch > 26, false) AS order_found, coalesce(product_batch > 26, false) AS product_found
FROM item_facts
WHERE item_batch <= 26 AND (order_found OR product_found)
