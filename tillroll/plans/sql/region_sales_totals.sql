SELECT region, round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS total_sales
FROM flat_sales GROUP BY region ORDER BY total_sales DESC NULLS LAST
