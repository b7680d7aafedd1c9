WITH corrected AS (
    SELECT * REPLACE (CASE upper(trim(status, ' ')) WHEN '3' THEN 'DELIVERED' WHEN 'CANCELED' THEN 'CANCELLED'
                      ELSE status END AS status)
    FROM raw_orders
    WHERE record_id IN (SELECT record_id FROM quarantine_orders)),
judged_again AS (WITH raw_orders AS (SELECT * FROM corrected) SELECT * FROM {judged_orders}),
outcomes AS (
    SELECT *, CASE WHEN _validation_error IS NOT NULL THEN 'still_invalid'
                   WHEN order_id IN (SELECT order_id FROM accepted_orders) THEN 'superseded'
                   WHEN row_number() OVER (PARTITION BY order_id, _validation_error ORDER BY batch_no, record_id) > 1
                       THEN 'superseded'
                   ELSE 'released' END AS outcome
    FROM judged_again),
days AS (
    SELECT order_date, sum(order_total) AS revenue
    FROM (SELECT order_date, order_total FROM sold_orders
          UNION ALL SELECT order_date, order_total FROM outcomes WHERE outcome = 'released' AND status <> 'CANCELLED')
    GROUP BY order_date)
SELECT record_id, order_id, status, _validation_error, outcome,
       CAST(CASE WHEN outcome = 'released' THEN revenue END AS DOUBLE) AS day_revenue
FROM outcomes o
LEFT JOIN days d ON o.order_date IS NOT DISTINCT FROM d.order_date
