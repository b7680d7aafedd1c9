SELECT *,
       CASE WHEN coalesce(product_id, '') = '' THEN 'missing_product_id'
            WHEN coalesce(product_name, '') = '' THEN 'missing_product_name'
            WHEN unit_price IS NULL THEN 'missing_or_invalid_unit_price'
            WHEN unit_price < 0 THEN 'negative_unit_price'
            WHEN active IS NULL THEN 'invalid_active_value' END AS _validation_error
FROM (
    SELECT record_id, batch_no, trim(product_id, ' ') AS product_id,
           array_to_string([if(w[1] = 'ß', 'Ss', upper(w[1])) || w[2:]
                            FOR w IN string_split(lower(trim(product_name, ' ')), ' ')], ' ') AS product_name,
           array_to_string([if(w[1] = 'ß', 'Ss', upper(w[1])) || w[2:]
                            FOR w IN string_split(lower(trim(category, ' ')), ' ')], ' ') AS category,
           array_to_string([if(w[1] = 'ß', 'Ss', upper(w[1])) || w[2:]
                            FOR w IN string_split(lower(trim(subcategory, ' ')), ' ')], ' ') AS subcategory,
           TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 2)) AS unit_price,
           CASE WHEN lower(trim(active, ' ')) IN ('true', '1', 'yes', 'y', 'active') THEN true
                WHEN lower(trim(active, ' ')) IN ('false', '0', 'no', 'n', 'inactive') THEN false END AS active,
           created_at, updated_at
    FROM raw_products)
