SELECT v.product_id, v.product_name, v.category, v.unit_price, v.active, v.updated_at, d.unit_price AS first_unit_price
FROM silver_product_versions v
JOIN dim_product d ON v.product_id = d.product_id
QUALIFY row_number() OVER (PARTITION BY v.product_id ORDER BY v.updated_at DESC NULLS LAST) = 1
