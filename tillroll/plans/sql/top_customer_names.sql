SELECT customer_name, count(*) AS total_orders,
  round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS total_sales,
  round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS total_profit
FROM flat_sales GROUP BY customer_name ORDER BY total_sales DESC NULLS LAST, customer_name NULLS LAST LIMIT 10
