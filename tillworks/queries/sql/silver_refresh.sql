SELECT entity, input_rows, rejected_rows, input_rows - rejected_rows - kept_rows AS repeated_rows, kept_rows
FROM (
    SELECT 'customers', count(*), count(_validation_error), (SELECT count(*) FROM accepted_customers) FROM judged_customers
    UNION ALL
    SELECT 'products', count(*), count(_validation_error), (SELECT count(*) FROM accepted_products) FROM judged_products
    UNION ALL
    SELECT 'orders', count(*), count(_validation_error), (SELECT count(*) FROM accepted_orders) FROM judged_orders
    UNION ALL
    SELECT 'order_items', count(*), count(_validation_error), (SELECT count(*) FROM accepted_items) FROM judged_items
) counts (entity, input_rows, rejected_rows, kept_rows)
