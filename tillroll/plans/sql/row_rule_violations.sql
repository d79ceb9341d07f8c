SELECT 'customers' AS table_name, customer_id AS row_key, 'customer_id not null' AS rule FROM shop_customers WHERE customer_id IS NULL
UNION SELECT 'customers', customer_id, 'customer_name not null' FROM shop_customers WHERE customer_name IS NULL
UNION SELECT 'customers', customer_id, 'email not null' FROM shop_customers WHERE email IS NULL
UNION SELECT 'customers', customer_id, 'registration_date not null' FROM shop_customers WHERE registration_date IS NULL
UNION SELECT 'customers', customer_id, 'customer_type not null' FROM shop_customers WHERE customer_type IS NULL
UNION SELECT 'customers', customer_id, 'customer_type in set' FROM shop_customers WHERE customer_type NOT IN ('REGULAR', 'PREMIUM', 'VIP')
UNION SELECT 'products', product_id, 'product_id not null' FROM shop_products WHERE product_id IS NULL
UNION SELECT 'products', product_id, 'product_name not null' FROM shop_products WHERE product_name IS NULL
UNION SELECT 'products', product_id, 'category not null' FROM shop_products WHERE category IS NULL
UNION SELECT 'products', product_id, 'subcategory not null' FROM shop_products WHERE subcategory IS NULL
UNION SELECT 'products', product_id, 'cost_price not null' FROM shop_products WHERE cost_price IS NULL
UNION SELECT 'products', product_id, 'cost_price >= 0' FROM shop_products WHERE cost_price < 0
UNION SELECT 'orders', order_id, 'order_id not null' FROM shop_orders WHERE order_id IS NULL
UNION SELECT 'orders', order_id, 'customer_id not null' FROM shop_orders WHERE customer_id IS NULL
UNION SELECT 'orders', order_id, 'order_date not null' FROM shop_orders WHERE order_date IS NULL
UNION SELECT 'orders', order_id, 'status not null' FROM shop_orders WHERE status IS NULL
UNION SELECT 'orders', order_id, 'region_code not null' FROM shop_orders WHERE region_code IS NULL
UNION SELECT 'orders', order_id, 'status in set' FROM shop_orders WHERE status NOT IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED')
UNION SELECT 'lines', item_id, 'item_id not null' FROM order_lines WHERE item_id IS NULL
UNION SELECT 'lines', item_id, 'order_id not null' FROM order_lines WHERE order_id IS NULL
UNION SELECT 'lines', item_id, 'product_id not null' FROM order_lines WHERE product_id IS NULL
UNION SELECT 'lines', item_id, 'quantity not null' FROM order_lines WHERE quantity IS NULL
UNION SELECT 'lines', item_id, 'unit_price not null' FROM order_lines WHERE unit_price IS NULL
UNION SELECT 'lines', item_id, 'discount_percent not null' FROM order_lines WHERE discount_percent IS NULL
UNION SELECT 'lines', item_id, 'unit_price >= 0' FROM order_lines WHERE unit_price < 0
UNION SELECT 'lines', item_id, 'discount_percent 0 to 100' FROM order_lines WHERE discount_percent NOT BETWEEN 0 AND 100
