SELECT * REPLACE (CAST(revenue AS DOUBLE) AS revenue)
FROM product_totals t
ORDER BY t.revenue DESC NULLS LAST, product_id
LIMIT 100
