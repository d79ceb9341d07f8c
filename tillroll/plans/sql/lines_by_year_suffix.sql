SELECT DISTINCT row_id, order_id, order_date, sales FROM flat_sales
WHERE length(order_date) >= 4 AND right(order_date, 4) = '2024'
