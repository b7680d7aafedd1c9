SELECT o.order_id, CAST(o.order_total AS DOUBLE) AS order_total, count(i.order_id) AS item_count,
       CAST(sum(line_total) AS DOUBLE) AS items_total, CAST(o.order_total - sum(line_total) AS DOUBLE) AS difference,
       CASE WHEN item_count = 0 THEN 'no_items'
            WHEN count(line_total) < item_count THEN 'incomplete'
            WHEN o.order_total = sum(line_total) THEN 'match'
            WHEN o.order_total > sum(line_total) THEN 'header_higher'
            ELSE 'header_lower' END AS verdict
FROM accepted_orders o
LEFT JOIN accepted_items i ON o.order_id = i.order_id
GROUP BY o.order_id, o.order_total
