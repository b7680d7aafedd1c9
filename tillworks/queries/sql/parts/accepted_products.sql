SELECT *
FROM judged_products
WHERE _validation_error IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_no, record_id) = 1
