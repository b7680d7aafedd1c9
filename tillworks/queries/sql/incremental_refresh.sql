WITH first_customers AS (SELECT * FROM raw_customers WHERE batch_no <= 26),
first_products AS (SELECT * FROM raw_products WHERE batch_no <= 26),
first_orders AS (SELECT * FROM raw_orders WHERE batch_no <= 26),
first_order_items AS (SELECT * FROM raw_order_items WHERE batch_no <= 26),
first_sizes AS (
    WITH raw_customers AS (SELECT * FROM first_customers),
         raw_products AS (SELECT * FROM first_products),
         raw_orders AS (SELECT * FROM first_orders),
         raw_order_items AS (SELECT * FROM first_order_items)
    SELECT * FROM {table_sizes})
SELECT 1 AS run_no, table_name, row_count, row_count AS row_change FROM first_sizes
UNION ALL
SELECT 2, table_name, b.row_count, b.row_count - a.row_count FROM first_sizes a JOIN table_sizes b USING (table_name)
UNION ALL
SELECT 3, table_name, row_count, 0 FROM table_sizes
