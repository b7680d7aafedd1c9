SELECT customer_id, milestone, order_id, batch_no, order_count, CAST(spent AS DOUBLE) AS lifetime_value
FROM (
    SELECT *, unnest([500, 2000, 10000]) AS milestone
    FROM (
        SELECT *, count(*) OVER so_far AS order_count, sum(order_total) OVER so_far AS spent
        FROM sold_orders
        WINDOW so_far AS (PARTITION BY customer_id ORDER BY batch_no, record_id)))
WHERE spent >= milestone
QUALIFY row_number() OVER (PARTITION BY customer_id, milestone ORDER BY order_count) = 1
