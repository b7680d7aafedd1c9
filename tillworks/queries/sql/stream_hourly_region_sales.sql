SELECT date_trunc('hour', make_timestamp(epoch_us(order_timestamp))) AT TIME ZONE 'UTC' AS hour_start,
       CASE WHEN c.region <> '' THEN c.region ELSE 'Unassigned' END AS region, count(*) AS order_count,
       CAST(sum(order_total) AS DOUBLE) AS revenue, CAST(max(order_total) AS DOUBLE) AS largest_order
FROM sold_orders
LEFT JOIN dim_customer c USING (customer_id)
WHERE order_timestamp IS NOT NULL
GROUP BY 1, 2
