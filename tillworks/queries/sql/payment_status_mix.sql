SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       coalesce(nullif(upper(trim(payment_method, ' ')), ''), 'UNSTATED') AS payment_method,
       count(*) FILTER (status = 'PROCESSING') AS processing, count(*) FILTER (status = 'SHIPPED') AS shipped,
       count(*) FILTER (status = 'DELIVERED') AS delivered, count(*) FILTER (status = 'CANCELLED') AS cancelled,
       cancelled / count(*) AS cancel_rate,
       CAST(coalesce(sum(order_total) FILTER (status <> 'CANCELLED'), 0) AS DOUBLE) AS revenue
FROM accepted_orders
GROUP BY 1, 2
