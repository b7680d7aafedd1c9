SELECT 'bronze_customers' AS table_name, 'bronze' AS quality, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'bronze_products', 'bronze', count(*) FROM raw_products
UNION ALL SELECT 'bronze_orders', 'bronze', count(*) FROM raw_orders
UNION ALL SELECT 'bronze_order_items', 'bronze', count(*) FROM raw_order_items
UNION ALL SELECT 'silver_customers', 'silver', count(*) FROM silver_customers
UNION ALL SELECT 'silver_products', 'silver', count(*) FROM silver_products
UNION ALL SELECT 'silver_orders', 'silver', count(*) FROM silver_orders
UNION ALL SELECT 'silver_order_items', 'silver', count(*) FROM silver_order_items
UNION ALL SELECT 'quarantine_customers', 'quarantine', count(*) FROM quarantine_customers
UNION ALL SELECT 'quarantine_products', 'quarantine', count(*) FROM quarantine_products
UNION ALL SELECT 'quarantine_orders', 'quarantine', count(*) FROM quarantine_orders
UNION ALL SELECT 'dim_customer', 'gold', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', 'gold', count(*) FROM dim_product
UNION ALL SELECT 'fact_orders', 'gold', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', 'gold', count(*) FROM fact_order_items
UNION ALL SELECT 'gold_daily_sales', 'gold', count(*) FROM gold_daily_sales
UNION ALL SELECT 'gold_customer_metrics', 'gold', count(*) FROM gold_customer_metrics
UNION ALL SELECT 'gold_product_performance', 'gold', count(*) FROM gold_product_performance
