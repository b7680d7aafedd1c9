SELECT m.*, coalesce(early_orders, 0) AS early_orders
FROM gold_customer_metrics m
LEFT JOIN (
    SELECT customer_id, count(*) AS early_orders
    FROM sold_orders o
    JOIN dim_customer_upsert c USING (customer_id)
    WHERE o.batch_no < c.first_batch
    GROUP BY customer_id) USING (customer_id)
