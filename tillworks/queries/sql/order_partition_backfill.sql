SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) FILTER (batch_no <= 40) AS rows_before,
       count(*) AS rows_after, CAST(sum(order_total) AS DOUBLE) AS total_after,
       CASE rows_before WHEN 0 THEN 'created' WHEN rows_after THEN 'untouched' ELSE 'backfilled' END AS action
FROM accepted_orders
GROUP BY order_month
