SELECT record_id, product_id, product_name, category, subcategory, unit_price, active, created_at, updated_at
FROM accepted_products
