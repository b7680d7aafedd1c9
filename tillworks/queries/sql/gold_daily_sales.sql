SELECT order_date, count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(order_total) AS DOUBLE) AS revenue,
       (CAST(sum(order_total) * 200 AS HUGEINT) + count(*)) // (2 * count(*)) / 100 AS average_order_value
FROM sold_orders
GROUP BY order_date
