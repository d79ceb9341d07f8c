WITH dated AS (SELECT *, try_strptime(order_date, '%m/%d/%Y') AS d FROM flat_sales)
SELECT strftime(d, '%Y-%m') AS order_month,
  round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS total_sales,
  round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS total_profit
FROM dated WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
