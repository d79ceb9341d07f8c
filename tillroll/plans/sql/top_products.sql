SELECT product_name, round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS total_sales
FROM flat_sales GROUP BY product_name ORDER BY total_sales DESC NULLS LAST, product_name NULLS LAST LIMIT 10
