SELECT *
FROM judged_customers
WHERE _validation_error IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY batch_no, record_id) = 1
