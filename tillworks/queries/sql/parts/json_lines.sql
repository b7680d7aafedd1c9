SELECT *, CASE WHEN json_valid(line) THEN json_type(line) <> 'OBJECT' ELSE true END AS malformed
FROM landing_lines
WHERE trim(line, ' ' || chr(9)) <> '' AND entity IN ('customers', 'products', 'orders', 'order_items')
