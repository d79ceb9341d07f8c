SELECT 'flat_sales' AS table_name, count(*) AS row_count FROM flat_sales
UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT customer_id, customer_name, segment, region FROM flat_sales)
UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM flat_sales)
UNION ALL SELECT 'lines', count(*) FROM (
  SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit FROM flat_sales)
