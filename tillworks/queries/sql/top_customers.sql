SELECT * REPLACE (CAST(lifetime_value AS DOUBLE) AS lifetime_value)
FROM customer_totals t
ORDER BY t.lifetime_value DESC, customer_id
LIMIT 100
