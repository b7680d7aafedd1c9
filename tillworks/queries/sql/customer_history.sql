SELECT customer_id, CAST(row_number() OVER by_time AS INTEGER) AS version_no,
       first_name, last_name, email, city, state, region,
       updated_at AS valid_from, lead(updated_at) OVER by_time AS valid_to, valid_to IS NULL AS is_current
FROM (
    SELECT *, [first_name, last_name, email, city, state, region] AS details
    FROM accepted_customers
    WHERE updated_at IS NOT NULL
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY updated_at))
WINDOW by_time AS (PARTITION BY customer_id ORDER BY updated_at)
