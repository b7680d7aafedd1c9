SELECT l.record_id, l.batch_no, l.landed_at,
       max(as_text) FILTER (name = 'order_id') AS order_id,
       max(as_text) FILTER (name = 'customer_id') AS customer_id,
       max(as_time) FILTER (name = 'order_timestamp') AS order_timestamp,
       max(as_text) FILTER (name = 'status') AS status,
       max(as_text) FILTER (name = 'payment_method') AS payment_method,
       max(as_double) FILTER (name = 'order_total') AS order_total,
       string_agg(name, ',' ORDER BY name) FILTER (NOT fits) AS rescued_fields, l.malformed
FROM json_lines l
LEFT JOIN json_fields f ON l.record_id = f.record_id
WHERE l.entity = 'orders'
GROUP BY ALL
