SELECT order_id, last(status ORDER BY batch_no, record_id) AS status,
       CAST(last(order_total ORDER BY batch_no, record_id) AS DOUBLE) AS order_total,
       last(record_id ORDER BY batch_no, record_id) AS record_id,
       first(status ORDER BY batch_no, record_id) AS first_status, count(*) AS state_count
FROM (
    SELECT *
    FROM judged_orders
    WHERE _validation_error IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, status, order_total ORDER BY batch_no, record_id) = 1)
GROUP BY order_id
