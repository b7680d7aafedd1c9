SELECT *,
       CASE WHEN coalesce(order_id, '') = '' THEN 'missing_order_id'
            WHEN coalesce(customer_id, '') = '' THEN 'missing_customer_id'
            WHEN coalesce(status, '') NOT IN ('PROCESSING', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'invalid_status'
            WHEN order_total IS NULL THEN 'missing_order_total'
            WHEN order_total < 0 THEN 'negative_order_total' END AS _validation_error
FROM (
    SELECT record_id, batch_no, landed_at, trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id,
           order_timestamp, CAST(make_timestamp(epoch_us(order_timestamp)) AS DATE) AS order_date,
           upper(trim(status, ' ')) AS status, payment_method,
           TRY_CAST(CAST(order_total AS VARCHAR) AS DECIMAL(18, 2)) AS order_total
    FROM raw_orders)
