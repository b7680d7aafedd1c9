SELECT order_item_id, order_id, customer_id, order_date, status, product_id, product_name, category, quantity,
       CAST(sale_unit_price AS DOUBLE) AS sale_unit_price, CAST(line_total AS DOUBLE) AS line_total
FROM item_facts
