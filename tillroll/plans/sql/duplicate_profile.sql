SELECT 'shop_customers' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows FROM shop_customers
UNION ALL SELECT 'shop_products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) FROM order_lines
UNION ALL SELECT 'flat_sales', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_sales)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM flat_sales)) FROM flat_sales
UNION ALL SELECT 'customer_master', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_master)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_master)) FROM customer_master
UNION ALL SELECT 'customer_updates', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_updates)) FROM customer_updates
UNION ALL SELECT 'catalog_listings', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_listings)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM catalog_listings)) FROM catalog_listings
