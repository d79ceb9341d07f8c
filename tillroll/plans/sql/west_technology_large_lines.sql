SELECT DISTINCT row_id, order_id, customer_name, product_name, sales, profit
FROM flat_sales WHERE category = 'Technology' AND region = 'West' AND sales > 500
