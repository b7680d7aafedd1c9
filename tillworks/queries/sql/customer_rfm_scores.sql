SELECT customer_id, most_recent_order_date, order_count, CAST(lifetime_value AS DOUBLE) AS lifetime_value,
       CAST(1 + 5 * (rank() OVER (ORDER BY t.most_recent_order_date) - 1) // count(*) OVER () AS INTEGER)
           AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY t.order_count) - 1) // count(*) OVER () AS INTEGER)
           AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY t.lifetime_value) - 1) // count(*) OVER () AS INTEGER)
           AS monetary_score
FROM customer_totals t
WHERE most_recent_order_date IS NOT NULL
