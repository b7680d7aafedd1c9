WITH records (entity, batch_no, error) AS (
    SELECT 'customers', batch_no, _validation_error FROM judged_customers
    UNION ALL SELECT 'products', batch_no, _validation_error FROM judged_products
    UNION ALL SELECT 'orders', batch_no, _validation_error FROM judged_orders
    UNION ALL SELECT 'order_items', batch_no, _validation_error FROM judged_items),
counted AS (
    SELECT e.entity, e.batch_no, count(r.entity) AS record_count, count(r.error) AS rejected_count
    FROM (SELECT DISTINCT batch_no, unnest(['customers', 'products', 'orders', 'order_items']) AS entity FROM records) e
    LEFT JOIN records r ON e.entity = r.entity AND e.batch_no = r.batch_no
    GROUP BY ALL)
SELECT *, rejected_count / nullif(record_count, 0) AS reject_rate,
       CASE WHEN count(*) OVER recent = 4 THEN avg(record_count) OVER recent END AS usual_count,
       CASE WHEN record_count = 0 THEN 'missing'
            WHEN rejected_count * 100 > record_count * 15 THEN 'rejects'
            WHEN record_count > 1.5 * usual_count THEN 'volume'
            ELSE 'ok' END AS alert
FROM counted
WINDOW recent AS (PARTITION BY entity ORDER BY batch_no ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
