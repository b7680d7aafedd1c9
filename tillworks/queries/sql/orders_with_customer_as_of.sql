SELECT o.order_id, o.customer_id, o.order_timestamp, v.updated_at AS version_at, v.city AS city_then,
       v.region AS region_then, d.region AS region_now
FROM accepted_orders o
ASOF LEFT JOIN accepted_customers v ON o.customer_id = v.customer_id AND o.order_timestamp >= v.updated_at
LEFT JOIN dim_customer d ON o.customer_id = d.customer_id
