SELECT 'gold_daily_sales' AS kpi_table, coalesce(CAST(order_date AS VARCHAR), 'undated') AS subject, order_count,
       revenue AS amount
FROM gold_daily_sales
UNION ALL SELECT 'gold_customer_metrics', customer_id, order_count, lifetime_value FROM gold_customer_metrics
UNION ALL SELECT 'gold_product_performance', product_id, order_count, revenue FROM gold_product_performance
