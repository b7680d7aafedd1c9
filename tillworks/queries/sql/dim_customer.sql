SELECT * EXCLUDE (record_id, batch_no, first_batch)
FROM dim_customer_upsert
