SELECT *
FROM gold_product_performance
JOIN (SELECT product_id, max(greatest(item_batch, order_batch)) AS last_batch FROM sold_items GROUP BY product_id)
    USING (product_id)
