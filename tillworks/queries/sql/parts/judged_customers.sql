SELECT record_id, batch_no, trim(customer_id, ' ') AS customer_id,
       trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name, lower(trim(email, ' ')) AS email,
       trim(city, ' ') AS city, upper(trim(state, ' ')) AS state, trim(region, ' ') AS region, created_at, updated_at,
       CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'missing_customer_id' END AS _validation_error
FROM raw_customers
