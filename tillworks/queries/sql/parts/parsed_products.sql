SELECT l.record_id, l.batch_no, l.landed_at,
       max(as_text) FILTER (name = 'product_id') AS product_id,
       max(as_text) FILTER (name = 'product_name') AS product_name,
       max(as_text) FILTER (name = 'category') AS category,
       max(as_text) FILTER (name = 'subcategory') AS subcategory,
       max(as_double) FILTER (name = 'unit_price') AS unit_price,
       max(as_text) FILTER (name = 'active') AS active,
       max(as_time) FILTER (name = 'created_at') AS created_at,
       max(as_time) FILTER (name = 'updated_at') AS updated_at,
       string_agg(name, ',' ORDER BY name) FILTER (NOT fits) AS rescued_fields, l.malformed
FROM json_lines l
LEFT JOIN json_fields f ON l.record_id = f.record_id
WHERE l.entity = 'products'
GROUP BY ALL
