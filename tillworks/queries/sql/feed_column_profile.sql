-- Joining a feed to one blank row keeps its columns in the result when it has no records.
WITH cells AS (
    SELECT 'customers' AS entity, *
    FROM (SELECT record_id, COLUMNS(r.* EXCLUDE (record_id, batch_no, landed_at))::VARCHAR
          FROM (SELECT 1) LEFT JOIN raw_customers r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT record_id, COLUMNS(r.* EXCLUDE (record_id, batch_no, landed_at))::VARCHAR
          FROM (SELECT 1) LEFT JOIN raw_products r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT record_id, COLUMNS(r.* EXCLUDE (record_id, batch_no, landed_at))::VARCHAR
          FROM (SELECT 1) LEFT JOIN raw_orders r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
    UNION ALL
    SELECT 'order_items', *
    FROM (SELECT record_id, COLUMNS(r.* EXCLUDE (record_id, batch_no, landed_at))::VARCHAR
          FROM (SELECT 1) LEFT JOIN raw_order_items r ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))),
counted AS (
    SELECT entity, column_name,
           column_name NOT IN ('created_at', 'updated_at', 'order_timestamp', 'unit_price', 'order_total', 'quantity',
                               'line_total') AS is_text,
           CASE WHEN NOT is_text AND value = '-0.0' THEN '0.0' ELSE value END AS content, count(record_id) AS n
    FROM cells
    GROUP BY ALL)
SELECT entity, column_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (content IS NULL), 0) AS BIGINT) AS null_count, count(content) AS distinct_count,
       coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
       CASE WHEN is_text THEN CAST(coalesce(sum(n) FILTER (trim(content, ' ') = ''), 0) AS BIGINT) END AS blank_count,
       CASE WHEN is_text THEN CAST(max(length(content)) AS INTEGER) END AS max_length
FROM counted
GROUP BY entity, column_name, is_text
