WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, email FROM accepted_customers WHERE regexp_full_match(email, '[^@]+@[^@]+')),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customer_totals
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN addresses a ON r.other_id = a.customer_id
    JOIN addresses b ON a.email = b.email)
SELECT r.customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size,
       CAST(sum(lifetime_value) AS DOUBLE) AS cluster_value
FROM reached r
JOIN customer_totals t ON r.other_id = t.customer_id
GROUP BY r.customer_id
