WITH cells AS (
    SELECT batch_no, unnest(['status', 'payment_method', 'order_total']) AS attribute,
           unnest([status, upper(trim(payment_method, ' ')),
                   CASE WHEN order_total < 0 THEN 'below 0' WHEN order_total < 50 THEN 'below 50'
                        WHEN order_total < 200 THEN 'below 200' WHEN order_total < 1000 THEN 'below 1000'
                        WHEN order_total >= 1000 THEN 'from 1000' END]) AS stated
    FROM judged_orders),
counts AS (
    SELECT batch_no, attribute, coalesce(nullif(stated, ''), 'UNSTATED') AS value, count(*) AS n FROM cells GROUP BY ALL),
gains AS (
    SELECT *, sum(n) OVER (PARTITION BY attribute, batch_no) AS size,
           sum(n) OVER (PARTITION BY attribute ORDER BY batch_no) - size AS size_before,
           n * size_before - (sum(n) OVER (PARTITION BY attribute, value ORDER BY batch_no) - n) * size AS gain
    FROM counts)
SELECT batch_no, attribute, CAST(size AS BIGINT) AS record_count,
       sum(greatest(gain, 0)) / nullif(size * size_before, 0) AS distance,
       first(value ORDER BY gain DESC, value) FILTER (gain > 0) AS rising_value, distance > 0.15 AS drifted
FROM gains
GROUP BY batch_no, attribute, size, size_before
