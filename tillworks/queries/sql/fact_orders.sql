SELECT o.order_id, o.customer_id, c.full_name AS customer_name, c.region AS customer_region, o.order_timestamp,
       o.order_date, o.status, o.payment_method, CAST(o.order_total AS DOUBLE) AS order_total
FROM accepted_orders o
LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
