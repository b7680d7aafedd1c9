WITH monthly AS (
    SELECT order_month, product_id, category, sum(quantity) AS units,
           CAST(coalesce(sum(line_total), 0) * 100 AS HUGEINT) AS cents
    FROM sold_items
    WHERE order_month IS NOT NULL
    GROUP BY ALL),
compared AS (
    SELECT coalesce(n.order_month, CAST(p.order_month + INTERVAL 1 MONTH AS DATE)) AS order_month,
           coalesce(n.category, p.category) AS category, p.cents AS past, n.cents AS now,
           (n.units - p.units) * ((2 * p.cents + sign(p.cents) * p.units) // (2 * p.units)) AS volume
    FROM monthly n
    FULL JOIN monthly p ON n.product_id = p.product_id AND n.order_month = p.order_month + INTERVAL 1 MONTH)
SELECT order_month, category,
       coalesce(sum(past), 0) / 100 AS previous_revenue,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(now - past - volume), 0) / 100 AS price_effect,
       coalesce(sum(now) FILTER (past IS NULL), 0) / 100 AS new_products,
       coalesce(sum(-past) FILTER (now IS NULL), 0) / 100 AS lost_products,
       coalesce(sum(now), 0) / 100 AS revenue
FROM compared
WHERE order_month > (SELECT min(order_month) FROM monthly) AND order_month <= (SELECT max(order_month) FROM monthly)
GROUP BY order_month, category
