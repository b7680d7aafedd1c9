SELECT order_date, CAST(amount AS DOUBLE) AS revenue,
       CAST(sum(amount) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date) AS DOUBLE) AS month_to_date,
       CASE WHEN row_number() OVER by_date >= 7 THEN avg(amount) OVER (by_date ROWS 6 PRECEDING) END AS average_7_days,
       (amount - lag(amount, 7) OVER by_date) / nullif(lag(amount, 7) OVER by_date, 0) AS week_change
FROM (
    SELECT order_date, coalesce(sum(order_total), 0) AS amount
    FROM (
        SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
        FROM sold_orders)
    LEFT JOIN sold_orders USING (order_date)
    GROUP BY order_date)
WINDOW by_date AS (ORDER BY order_date)
