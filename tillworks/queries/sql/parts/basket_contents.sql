SELECT DISTINCT order_id, product_id
FROM sold_items
