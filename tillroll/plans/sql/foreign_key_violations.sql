SELECT DISTINCT 'orders.customer_id to customers' AS relationship, order_id AS child_key, customer_id AS missing_value
FROM shop_orders o WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION
SELECT DISTINCT 'order_lines.order_id to orders', item_id, order_id
FROM order_lines l WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION
SELECT DISTINCT 'order_lines.product_id to products', item_id, product_id
FROM order_lines l WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)
