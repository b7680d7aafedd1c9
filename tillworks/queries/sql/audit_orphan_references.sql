SELECT relation, missing_key, count(*) AS row_count, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS amount,
       min(batch_no) AS first_batch, coalesce(bool_or(quarantined), false) AS quarantined
FROM (
    SELECT 'order_customer', customer_id, order_total, batch_no, false
    FROM accepted_orders ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'item_order', order_id, line_total, batch_no, order_id IN (SELECT order_id FROM quarantine_orders)
    FROM accepted_items ANTI JOIN accepted_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', product_id, line_total, batch_no, product_id IN (SELECT product_id FROM quarantine_products)
    FROM accepted_items ANTI JOIN dim_product USING (product_id)
) orphans (relation, missing_key, amount, batch_no, quarantined)
GROUP BY relation, missing_key
