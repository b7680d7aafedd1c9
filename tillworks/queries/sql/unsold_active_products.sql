SELECT p.product_id, p.product_name, p.category, max(order_date) AS last_sold_on,
       CAST(DATE '2025-12-31' - last_sold_on AS INTEGER) AS idle_days
FROM dim_product p
LEFT JOIN sold_items i ON p.product_id = i.product_id AND order_date <= DATE '2025-12-31'
WHERE p.active
GROUP BY p.product_id, p.product_name, p.category
HAVING idle_days IS NULL OR idle_days >= 90
