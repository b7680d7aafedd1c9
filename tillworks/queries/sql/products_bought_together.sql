WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_contents) / (a.baskets * b.baskets) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
