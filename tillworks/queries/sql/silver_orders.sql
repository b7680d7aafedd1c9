SELECT record_id, batch_no, order_id, customer_id, order_timestamp, order_date, status, payment_method,
       CAST(order_total AS DOUBLE) AS order_total
FROM accepted_orders
