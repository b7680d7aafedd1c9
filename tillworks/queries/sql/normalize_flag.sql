SELECT r.active AS raw_flag, j.active, count(*) AS row_count
FROM raw_products r
JOIN judged_products j ON r.record_id = j.record_id
GROUP BY ALL
