SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST) AS newest_first,
       row_number() OVER (ORDER BY order_date NULLS FIRST) AS oldest_first, *
FROM gold_daily_sales
