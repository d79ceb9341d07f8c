SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'flat_sales', count(*) FROM flat_sales
UNION ALL SELECT 'customer_master', count(*) FROM customer_master
UNION ALL SELECT 'customer_updates', count(*) FROM customer_updates
UNION ALL SELECT 'catalog_listings', count(*) FROM catalog_listings
