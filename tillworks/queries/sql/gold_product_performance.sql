SELECT * REPLACE (CAST(revenue AS DOUBLE) AS revenue)
FROM product_totals
