SELECT q.record_id, q.order_id, q._validation_error, a.record_id AS accepted_record_id,
       CASE WHEN coalesce(q.order_id, '') = '' THEN 'unidentifiable'
            WHEN a.record_id IS NULL THEN 'open'
            WHEN (a.batch_no, a.record_id) > (q.batch_no, q.record_id) THEN 'corrected'
            ELSE 'already_accepted' END AS resolution,
       CASE WHEN resolution = 'corrected' THEN a.batch_no - q.batch_no END AS batches_waited
FROM judged_orders q
LEFT JOIN accepted_orders a ON q.order_id = a.order_id
WHERE q._validation_error IS NOT NULL
