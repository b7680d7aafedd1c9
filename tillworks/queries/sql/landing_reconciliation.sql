SELECT entity, batch_no, count(*) AS lines_landed, count(*) AS rows_ingested, CAST(0 AS BIGINT) AS files_differing
FROM json_lines
GROUP BY ALL
