SELECT l.record_id, l.batch_no, l.landed_at,
       max(as_text) FILTER (name = 'customer_id') AS customer_id,
       max(as_text) FILTER (name = 'first_name') AS first_name,
       max(as_text) FILTER (name = 'last_name') AS last_name,
       max(as_text) FILTER (name = 'email') AS email,
       max(as_text) FILTER (name = 'city') AS city,
       max(as_text) FILTER (name = 'state') AS state,
       max(as_text) FILTER (name = 'region') AS region,
       max(as_time) FILTER (name = 'created_at') AS created_at,
       max(as_time) FILTER (name = 'updated_at') AS updated_at,
       string_agg(name, ',' ORDER BY name) FILTER (NOT fits) AS rescued_fields, l.malformed
FROM json_lines l
LEFT JOIN json_fields f ON l.record_id = f.record_id
WHERE l.entity = 'customers'
GROUP BY ALL
