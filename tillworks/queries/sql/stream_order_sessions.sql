SELECT customer_id, min(order_timestamp) AS session_start, max(order_timestamp) AS session_end,
       count(*) AS order_count, CAST(sum(order_total) AS DOUBLE) AS session_total
FROM (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS session_no
    FROM (
        SELECT *, epoch_us(order_timestamp)
                      - lag(epoch_us(order_timestamp)) OVER (PARTITION BY customer_id ORDER BY order_timestamp) AS pause
        FROM accepted_orders
        WHERE order_timestamp IS NOT NULL))
GROUP BY customer_id, session_no
