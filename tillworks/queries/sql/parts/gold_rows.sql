-- Every row of the seven gold tables, with its key, its money and all its values.
SELECT 'dim_customer' AS table_name, customer_id AS key, NULL AS amount, to_json(t) AS content FROM dim_customer t
UNION ALL SELECT 'dim_product', product_id, unit_price, to_json(t) FROM dim_product t
UNION ALL SELECT 'fact_orders', order_id, o.order_total, to_json(t)
          FROM fact_orders t JOIN accepted_orders o USING (order_id)
UNION ALL SELECT 'fact_order_items', order_item_id, line_total, to_json(t) FROM item_facts t
UNION ALL SELECT 'gold_daily_sales', CAST(order_date AS VARCHAR), sum(order_total), to_json(count(*))
          FROM sold_orders GROUP BY order_date
UNION ALL SELECT 'gold_customer_metrics', customer_id, lifetime_value, to_json(t) FROM customer_totals t
UNION ALL SELECT 'gold_product_performance', product_id, revenue, to_json(t) FROM product_totals t
