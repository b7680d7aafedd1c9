SELECT product_id, CAST(amount AS DOUBLE) AS revenue, so_far / whole AS cumulative_share,
       CASE WHEN (so_far - amount) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - amount) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, revenue AS amount, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS so_far,
           sum(revenue) OVER () AS whole
    FROM product_totals
    WHERE revenue > 0)
