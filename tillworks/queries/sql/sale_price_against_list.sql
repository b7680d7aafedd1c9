SELECT i.order_item_id, i.product_id, i.quantity, CAST(i.sale_unit_price AS DOUBLE) AS sale_unit_price,
       CAST(v.unit_price AS DOUBLE) AS list_unit_price,
       CAST(i.quantity * (CAST(v.unit_price AS DECIMAL(28, 2)) - i.sale_unit_price) AS DOUBLE) AS discount
FROM sold_items i
ASOF LEFT JOIN silver_product_versions v ON i.product_id = v.product_id AND i.order_timestamp >= v.updated_at
