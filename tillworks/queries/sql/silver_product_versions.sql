SELECT record_id, product_id, product_name, category, subcategory, unit_price, active, created_at, updated_at
FROM judged_products
WHERE _validation_error IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY batch_no, record_id) = 1
