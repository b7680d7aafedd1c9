SELECT order_month, category,
       CAST(row_number() OVER (PARTITION BY order_month, category
                               ORDER BY coalesce(sum(line_total), 0) DESC, product_id) AS INTEGER) AS place,
       product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS revenue
FROM sold_items
WHERE order_date IS NOT NULL
GROUP BY order_month, category, product_id, product_name
QUALIFY place <= 5
