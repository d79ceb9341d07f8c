SELECT * FROM order_lines WHERE quantity IS DISTINCT FROM 0
