SELECT entity, count(records) AS key_count, count(*) FILTER (records > 1) AS duplicate_groups,
       CAST(coalesce(sum(records - 1), 0) AS BIGINT) AS surplus_records,
       count(*) FILTER (variants > 1) AS conflicting_groups, coalesce(max(records), 0) AS largest_group
FROM (VALUES ('customers'), ('products'), ('orders'), ('order_items')) entities (entity)
LEFT JOIN (
    SELECT 'customers', count(*),
           count(DISTINCT (first_name, last_name, email, city, state, region, created_at, updated_at))
    FROM raw_customers
    WHERE trim(customer_id, ' ') <> ''
    GROUP BY trim(customer_id, ' ')
    UNION ALL
    SELECT 'products', count(*),
           count(DISTINCT (product_name, category, subcategory, unit_price, active, created_at, updated_at))
    FROM raw_products
    WHERE trim(product_id, ' ') <> ''
    GROUP BY trim(product_id, ' ')
    UNION ALL
    SELECT 'orders', count(*),
           count(DISTINCT (customer_id, order_timestamp, status, payment_method, order_total))
    FROM raw_orders
    WHERE trim(order_id, ' ') <> ''
    GROUP BY trim(order_id, ' ')
    UNION ALL
    SELECT 'order_items', count(*),
           count(DISTINCT (order_id, product_id, quantity, unit_price, line_total))
    FROM raw_order_items
    WHERE trim(order_item_id, ' ') <> ''
    GROUP BY trim(order_item_id, ' ')
) keys (entity, records, variants) USING (entity)
GROUP BY entity
