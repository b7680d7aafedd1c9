SELECT record_id, CAST(expected AS DOUBLE) AS expected_total, CAST(stated AS DOUBLE) AS stated_total,
       CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
            WHEN price IS NULL OR price < 0 THEN 'invalid_unit_price'
            WHEN stated IS NULL THEN 'missing_line_total'
            WHEN expected <> stated THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM (
    SELECT record_id, quantity, TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(22, 6)) AS price,
           CASE WHEN quantity > 0 AND price >= 0 THEN round(quantity * price, 2) END AS expected,
           TRY_CAST(CAST(line_total AS VARCHAR) AS DECIMAL(18, 2)) AS stated
    FROM raw_order_items)
