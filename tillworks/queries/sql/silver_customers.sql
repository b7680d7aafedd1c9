SELECT record_id, customer_id, first_name, last_name, email, city, state, region, created_at, updated_at
FROM accepted_customers
