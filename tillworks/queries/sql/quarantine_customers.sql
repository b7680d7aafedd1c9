SELECT record_id, customer_id, first_name, last_name, email, city, state, region, created_at, updated_at,
       _validation_error
FROM judged_customers
WHERE _validation_error IS NOT NULL
