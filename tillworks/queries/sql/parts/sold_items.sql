SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM item_facts
WHERE status <> 'CANCELLED'
