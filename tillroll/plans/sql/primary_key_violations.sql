SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS row_count FROM shop_customers
  GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'products', product_id, count(*) FROM shop_products GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'orders', order_id, count(*) FROM shop_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'lines', item_id, count(*) FROM order_lines GROUP BY item_id HAVING count(*) > 1 OR item_id IS NULL
