-- One row per non-null top-level field, with its value as each column type would take it.
SELECT *, list_contains(business_columns, name) AND CASE
           WHEN name IN ('created_at', 'updated_at', 'order_timestamp') THEN as_time IS NOT NULL
           WHEN name IN ('unit_price', 'order_total', 'line_total') THEN as_double IS NOT NULL
           WHEN name = 'quantity' THEN as_int IS NOT NULL
           ELSE true END AS fits
FROM (
    SELECT record_id, batch_no, entity, name, value ->> '$' AS as_text,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(as_text AS DOUBLE) END AS as_double,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(as_text AS INTEGER) END AS as_int,
           CASE WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                    THEN TRY_CAST(as_text AS TIMESTAMPTZ)
                WHEN regexp_full_match(as_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
                    THEN TRY_CAST(as_text || 'Z' AS TIMESTAMPTZ) END AS as_time,
           string_split(CASE entity
               WHEN 'customers' THEN 'customer_id first_name last_name email city state region created_at updated_at'
               WHEN 'products' THEN 'product_id product_name category subcategory unit_price active created_at updated_at'
               WHEN 'orders' THEN 'order_id customer_id order_timestamp status payment_method order_total'
               ELSE 'order_item_id order_id product_id quantity unit_price line_total' END, ' ') AS business_columns
    FROM (
        SELECT *, unnest(json_keys(object)) AS name, unnest(json_extract(object, '$.*')) AS value
        FROM (SELECT *, CASE WHEN NOT malformed THEN line END AS object FROM json_lines))
    WHERE json_type(value) <> 'NULL')
