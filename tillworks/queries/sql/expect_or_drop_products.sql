SELECT record_id, product_id, product_name, unit_price, active
FROM judged_products
WHERE _validation_error IS NULL OR _validation_error = 'invalid_active_value'
