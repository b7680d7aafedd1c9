SELECT product_id, product_name, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT order_id) AS order_count, sum(line_total) AS revenue
FROM sold_items
GROUP BY ALL
