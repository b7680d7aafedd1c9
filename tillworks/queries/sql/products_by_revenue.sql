SELECT row_number() OVER (ORDER BY t.revenue DESC NULLS LAST, product_id) AS place,
       product_id, product_name, category, units_sold, CAST(revenue AS DOUBLE) AS revenue
FROM product_totals t
