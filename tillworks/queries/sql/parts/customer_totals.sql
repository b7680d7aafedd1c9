SELECT c.customer_id, c.full_name, c.region, count(DISTINCT o.order_id) AS order_count,
       coalesce(sum(o.order_total), 0) AS lifetime_value, max(o.order_date) AS most_recent_order_date
FROM dim_customer c
LEFT JOIN sold_orders o ON c.customer_id = o.customer_id
GROUP BY ALL
