WITH kept AS (SELECT * FROM raw_orders WHERE batch_no <> 31),
rebuilt AS (WITH raw_orders AS (SELECT * FROM kept) SELECT * FROM {gold_daily_sales})
SELECT coalesce(b.order_date, a.order_date) AS order_date,
       coalesce(b.order_count, 0) AS orders_before, coalesce(b.revenue, 0) AS revenue_before,
       coalesce(a.order_count, 0) AS orders_after, coalesce(a.revenue, 0) AS revenue_after
FROM gold_daily_sales b
FULL JOIN rebuilt a ON a.order_date IS NOT DISTINCT FROM b.order_date
