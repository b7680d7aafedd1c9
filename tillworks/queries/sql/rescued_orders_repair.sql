WITH recovered AS (
    SELECT record_id,
           max(TRY_CAST(ltrim(as_text, '$') AS DOUBLE))
               FILTER (name = 'order_total' AND regexp_full_match(as_text, '\$?-?[0-9]+(\.[0-9]+)?')) AS quoted_total,
           arg_min(as_text, name) FILTER (lower(name) = 'order_id') AS order_id,
           arg_min(as_text, name) FILTER (lower(name) = 'customer_id') AS customer_id,
           arg_min(as_time, name) FILTER (lower(name) = 'order_timestamp') AS order_timestamp,
           arg_min(as_text, name) FILTER (lower(name) = 'status') AS status,
           arg_min(as_text, name) FILTER (lower(name) = 'payment_method') AS payment_method,
           arg_min(as_double, name) FILTER (lower(name) = 'order_total') AS order_total
    FROM json_fields
    WHERE entity = 'orders' AND NOT fits
    GROUP BY record_id),
raw_orders AS (
    SELECT record_id, batch_no, landed_at,
           coalesce(o.order_id, r.order_id) AS order_id,
           coalesce(o.customer_id, r.customer_id) AS customer_id,
           coalesce(o.order_timestamp, r.order_timestamp) AS order_timestamp,
           coalesce(o.status, r.status) AS status,
           coalesce(o.payment_method, r.payment_method) AS payment_method,
           coalesce(o.order_total, r.quoted_total, r.order_total) AS order_total,
           len([n FOR n IN [o.order_id, o.customer_id, o.order_timestamp::VARCHAR, o.status, o.payment_method,
                            o.order_total::VARCHAR] IF n IS NULL]) AS nulls_before
    FROM parsed_orders o
    JOIN recovered r USING (record_id))
SELECT o.batch_no, o.order_id, o.customer_id, o.order_timestamp, o.status, o.payment_method, o.order_total,
       CAST(nulls_before - len([n FOR n IN [o.order_id, o.customer_id, o.order_timestamp::VARCHAR, o.status,
                                            o.payment_method, o.order_total::VARCHAR] IF n IS NULL]) AS INTEGER)
           AS repaired_count,
       j._validation_error
FROM raw_orders o
JOIN {judged_orders} j USING (record_id)
