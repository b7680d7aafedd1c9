SELECT *
FROM accepted_orders
WHERE status <> 'CANCELLED'
