SELECT batch_no, count(*) AS order_count, count(*) FILTER (delay > 7) AS late_count,
       CAST(coalesce(sum(order_total) FILTER (delay > 7), 0) AS DOUBLE) AS late_total,
       count(*) FILTER (delay < 0) AS future_count, count(*) - count(order_date) AS undated_count,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT *, CAST(make_timestamp(epoch_us(landed_at)) AS DATE) - order_date AS delay FROM accepted_orders)
GROUP BY batch_no
