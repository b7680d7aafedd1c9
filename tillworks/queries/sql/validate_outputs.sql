SELECT 'exists' AS check_name, table_name, CAST(1 AS BIGINT) AS observed, true AS passed FROM table_sizes
UNION ALL
SELECT 'not_empty', table_name, row_count, row_count > 0
FROM table_sizes
WHERE quality = 'silver' OR table_name = 'gold_daily_sales'
UNION ALL
SELECT 'has_rejects', table_name, row_count, row_count >= 1
FROM table_sizes
WHERE table_name IN ('quarantine_orders', 'quarantine_customers')
UNION ALL
SELECT 'unique_key', 'silver_orders', count(*), count(*) = 0
FROM (SELECT count(*) AS copies FROM silver_orders GROUP BY order_id)
WHERE copies > 1
