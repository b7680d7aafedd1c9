SELECT * REPLACE (CAST(lifetime_value AS DOUBLE) AS lifetime_value)
FROM customer_totals
