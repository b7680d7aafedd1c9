SELECT CAST(3 - grouping(order_month) - grouping(region) - grouping(category) AS INTEGER) AS level,
       order_month, region, category, CAST(sum(quantity) AS BIGINT) AS units_sold,
       count(DISTINCT order_id) AS order_count, CAST(coalesce(sum(line_total), 0) AS DOUBLE) AS revenue
FROM sold_items
LEFT JOIN dim_customer USING (customer_id)
GROUP BY ROLLUP (order_month, region, category)
HAVING count(*) > 0
