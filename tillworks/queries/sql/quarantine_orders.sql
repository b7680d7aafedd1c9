SELECT record_id, order_id, customer_id, order_timestamp, status, payment_method,
       CAST(order_total AS DOUBLE) AS order_total, _validation_error
FROM judged_orders
WHERE _validation_error IS NOT NULL
