SELECT s.order_date, s.batch_no, count(*) FILTER (o.batch_no = s.batch_no) AS new_orders, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, CAST(sum(order_total) AS DOUBLE) AS revenue,
       (CAST(sum(order_total) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) / 100 AS average_order_value,
       s.batch_no = max(s.batch_no) OVER (PARTITION BY s.order_date) AS is_latest
FROM (SELECT DISTINCT order_date, batch_no FROM sold_orders) s
JOIN sold_orders o ON o.order_date IS NOT DISTINCT FROM s.order_date AND o.batch_no <= s.batch_no
GROUP BY s.order_date, s.batch_no
