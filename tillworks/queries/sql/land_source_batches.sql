SELECT 'customers' AS entity, batch_no, count(*) AS record_count,
       9 * count(*) - count(customer_id) - count(first_name) - count(last_name) - count(email) - count(city) -
           count(state) - count(region) - count(created_at) - count(updated_at) AS null_values,
       CAST(sum(length(concat(customer_id, first_name, last_name, email, city, state, region))) AS BIGINT) AS
           text_chars
FROM raw_customers
GROUP BY batch_no
UNION ALL
SELECT 'products' AS entity, batch_no, count(*) AS record_count,
       8 * count(*) - count(product_id) - count(product_name) - count(category) - count(subcategory) -
           count(unit_price) - count(active) - count(created_at) - count(updated_at) AS null_values,
       CAST(sum(length(concat(product_id, product_name, category, subcategory, active))) AS BIGINT) AS text_chars
FROM raw_products
GROUP BY batch_no
UNION ALL
SELECT 'orders' AS entity, batch_no, count(*) AS record_count,
       6 * count(*) - count(order_id) - count(customer_id) - count(order_timestamp) - count(status) -
           count(payment_method) - count(order_total) AS null_values,
       CAST(sum(length(concat(order_id, customer_id, status, payment_method))) AS BIGINT) AS text_chars
FROM raw_orders
GROUP BY batch_no
UNION ALL
SELECT 'order_items' AS entity, batch_no, count(*) AS record_count,
       6 * count(*) - count(order_item_id) - count(order_id) - count(product_id) - count(quantity) - count(unit_price)
           - count(line_total) AS null_values,
       CAST(sum(length(concat(order_item_id, order_id, product_id))) AS BIGINT) AS text_chars
FROM raw_order_items
GROUP BY batch_no
