SELECT i.order_item_id, i.order_id, CAST(i.line_total AS DOUBLE) AS line_total, o.order_id IS NOT NULL AS matched,
       o.customer_id, o.status,
       CAST(trunc((epoch_us(o.landed_at) - epoch_us(i.landed_at)) / 1000000) AS BIGINT) AS wait_seconds
FROM accepted_items i
LEFT JOIN accepted_orders o
    ON i.order_id = o.order_id AND abs(epoch_us(o.landed_at) - epoch_us(i.landed_at)) <= epoch_us(INTERVAL 336 HOURS)
