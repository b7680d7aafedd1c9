SELECT i.order_item_id, i.order_id, o.customer_id, o.order_date, o.status, i.product_id, p.product_name, p.category,
       i.quantity, i.unit_price AS sale_unit_price, i.line_total, o.order_timestamp,
       i.batch_no AS item_batch, o.batch_no AS order_batch, p.batch_no AS product_batch
FROM accepted_items i
LEFT JOIN accepted_orders o ON i.order_id = o.order_id
LEFT JOIN accepted_products p ON i.product_id = p.product_id
