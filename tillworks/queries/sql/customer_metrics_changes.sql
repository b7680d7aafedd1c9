WITH old_customers AS (SELECT * FROM raw_customers WHERE batch_no <= 52),
old_orders AS (SELECT * FROM raw_orders WHERE batch_no <= 52),
old_metrics AS (
    WITH raw_customers AS (SELECT * FROM old_customers), raw_orders AS (SELECT * FROM old_orders)
    SELECT * FROM {customer_totals})
SELECT n.customer_id, CASE WHEN o.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN change = 'update' THEN concat_ws(',',
           CASE WHEN o.full_name <> n.full_name THEN 'full_name' END,
           CASE WHEN o.region IS DISTINCT FROM n.region THEN 'region' END,
           CASE WHEN o.order_count <> n.order_count THEN 'order_count' END,
           CASE WHEN o.lifetime_value <> n.lifetime_value THEN 'lifetime_value' END,
           CASE WHEN o.most_recent_order_date IS DISTINCT FROM n.most_recent_order_date
                THEN 'most_recent_order_date' END) END AS changed_columns,
       n.full_name, n.region, n.order_count, CAST(n.lifetime_value AS DOUBLE) AS lifetime_value, n.most_recent_order_date
FROM customer_totals n
LEFT JOIN old_metrics o ON n.customer_id = o.customer_id
WHERE changed_columns IS DISTINCT FROM ''
