SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, city, state, region,
       created_at, updated_at, record_id, batch_no, min(batch_no) OVER (PARTITION BY customer_id) AS first_batch
FROM accepted_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
