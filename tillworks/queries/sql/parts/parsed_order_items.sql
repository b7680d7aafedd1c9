SELECT l.record_id, l.batch_no, l.landed_at,
       max(as_text) FILTER (name = 'order_item_id') AS order_item_id,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_text) FILTER (name = 'product_id') AS product_id,
       max(as_int) FILTER (name = 'quantity') AS quantity,
       max(as_double) FILTER (name = 'unit_price') AS unit_price,
       max(as_double) FILTER (name = 'line_total') AS line_total,
       string_agg(name, ',' ORDER BY name) FILTER (NOT fits) AS rescued_fields, l.malformed
FROM json_lines l
LEFT JOIN json_fields f ON l.record_id = f.record_id
WHERE l.entity = 'order_items'
GROUP BY ALL
