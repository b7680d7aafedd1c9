SELECT row_number() OVER (ORDER BY t.lifetime_value DESC, customer_id) AS place,
       customer_id, full_name, order_count, CAST(lifetime_value AS DOUBLE) AS lifetime_value
FROM customer_totals t
