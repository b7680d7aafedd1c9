SELECT entity, rule.key AS rule_name, records - rule.value AS passed, rule.value AS failed,
       CAST(coalesce(first_errors[rule.key], 0) AS BIGINT) AS first_failed
FROM (
    SELECT 'products', count(*), histogram(_validation_error), unnest(map_entries(MAP {
        'missing_product_id': count(*) FILTER (coalesce(product_id, '') = ''),
        'missing_product_name': count(*) FILTER (coalesce(product_name, '') = ''),
        'missing_or_invalid_unit_price': count(*) FILTER (unit_price IS NULL),
        'negative_unit_price': count(*) FILTER (coalesce(unit_price, 0) < 0),
        'invalid_active_value': count(*) FILTER (active IS NULL),
        'valid_product': count(*) FILTER (coalesce(_validation_error <> 'invalid_active_value', false))}))
    FROM judged_products
    UNION ALL
    SELECT 'customers', count(*), histogram(_validation_error), unnest(map_entries(MAP {
        'missing_customer_id': count(*) FILTER (coalesce(customer_id, '') = '')}))
    FROM judged_customers
    UNION ALL
    SELECT 'orders', count(*), histogram(_validation_error), unnest(map_entries(MAP {
        'missing_order_id': count(*) FILTER (coalesce(order_id, '') = ''),
        'missing_customer_id': count(*) FILTER (coalesce(customer_id, '') = ''),
        'invalid_status':
            count(*) FILTER (coalesce(status, '') NOT IN ('PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED')),
        'missing_order_total': count(*) FILTER (order_total IS NULL),
        'negative_order_total': count(*) FILTER (coalesce(order_total, 0) < 0)}))
    FROM judged_orders
    UNION ALL
    SELECT 'order_items', count(*), histogram(_validation_error), unnest(map_entries(MAP {
        'missing_key': count(*) FILTER (coalesce(_validation_error = 'missing_key', false)),
        'invalid_quantity': count(*) FILTER (coalesce(quantity, 0) <= 0),
        'invalid_unit_price': count(*) FILTER (coalesce(unit_price, -1) < 0)}))
    FROM judged_items
) counts (entity, records, first_errors, rule)
