SELECT entity, field_name, problem, count(*) AS line_count, min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       count(*) / any_value(lines) AS line_share
FROM (
    SELECT entity, batch_no, name AS field_name,
           CASE WHEN list_contains(business_columns, name) THEN 'wrong_type'
                WHEN list_contains(business_columns, lower(name)) THEN 'wrong_case'
                ELSE 'unknown_field' END AS problem
    FROM json_fields
    WHERE NOT fits
    UNION ALL
    SELECT entity, batch_no, '', 'malformed' FROM json_lines WHERE malformed)
JOIN (SELECT entity, count(*) AS lines FROM json_lines GROUP BY entity) USING (entity)
GROUP BY entity, field_name, problem
