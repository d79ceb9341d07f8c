SELECT * FROM flat_sales WHERE order_id IS NULL OR customer_name IS NULL
