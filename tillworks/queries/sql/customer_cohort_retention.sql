WITH cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM sold_orders
    GROUP BY customer_id)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       CAST(sum(order_total) AS DOUBLE) AS revenue
FROM sold_orders
JOIN cohorts USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
