WITH RECURSIVE basket_total AS (SELECT count(DISTINCT order_id) AS baskets FROM basket_contents),
occurrences (order_id, products) AS (
    SELECT DISTINCT order_id, CAST([] AS VARCHAR[]) FROM basket_contents
    UNION ALL
    SELECT o.order_id, list_append(o.products, c.product_id)
    FROM occurrences o
    JOIN basket_contents c ON o.order_id = c.order_id AND c.product_id > coalesce(o.products[-1], '')
    QUALIFY count(*) OVER (PARTITION BY o.products, c.product_id) * 1000
        >= (SELECT greatest(10000, baskets) FROM basket_total))
SELECT array_to_string(products, ',') AS product_ids, CAST(len(products) AS INTEGER) AS set_size,
       count(*) AS basket_count, count(*) / (SELECT baskets FROM basket_total) AS support
FROM occurrences
WHERE len(products) >= 2
GROUP BY products
