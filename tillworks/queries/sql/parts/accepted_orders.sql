SELECT *
FROM judged_orders
WHERE _validation_error IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no, record_id) = 1
