SELECT DISTINCT row_id, 'zero_sales' AS check_name FROM flat_sales WHERE sales = 0
UNION SELECT DISTINCT row_id, 'empty_region' FROM flat_sales WHERE region = ''
UNION SELECT DISTINCT row_id, 'empty_category' FROM flat_sales WHERE category = ''
