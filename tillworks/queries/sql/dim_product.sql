SELECT product_id, product_name, category, unit_price, active, updated_at
FROM accepted_products
