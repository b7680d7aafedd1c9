WITH raw_customers AS (SELECT * FROM parsed_customers),
     raw_products AS (SELECT * FROM parsed_products),
     raw_orders AS (SELECT * FROM parsed_orders),
     raw_order_items AS (SELECT * FROM parsed_order_items)
SELECT * FROM {kpi_rows}
