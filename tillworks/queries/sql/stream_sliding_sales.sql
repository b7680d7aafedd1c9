SELECT first_day, first_day + 6 AS last_day, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(order_total) AS DOUBLE) AS revenue
FROM (SELECT *, order_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS first_day FROM sold_orders WHERE order_date IS NOT NULL)
GROUP BY first_day
