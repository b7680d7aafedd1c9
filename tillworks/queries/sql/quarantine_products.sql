SELECT *
FROM standardize_products
WHERE _validation_error IS NOT NULL
