SELECT table_name, row_count, CAST(amount AS DOUBLE) AS amount
FROM (
    SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_product', count(*), coalesce(sum(unit_price), 0) FROM dim_product
    UNION ALL SELECT 'fact_orders', count(*), coalesce(sum(order_total), 0) FROM accepted_orders
    UNION ALL SELECT 'fact_order_items', count(*), coalesce(sum(line_total), 0) FROM item_facts
    UNION ALL SELECT 'gold_daily_sales', count(*), (SELECT coalesce(sum(order_total), 0) FROM sold_orders)
              FROM gold_daily_sales
    UNION ALL SELECT 'gold_customer_metrics', count(*), coalesce(sum(lifetime_value), 0) FROM customer_totals
    UNION ALL SELECT 'gold_product_performance', count(*), coalesce(sum(revenue), 0) FROM product_totals
) totals (table_name, row_count, amount)
