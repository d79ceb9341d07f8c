-- with: normalized_sales
stats AS (SELECT sum(sales::DECIMAL(20,6)) AS s, count(sales) AS n FROM sales_lines),
result AS (
  SELECT l.row_id, l.order_id, c.customer_name, round(l.sales::DECIMAL(20,6), 2)::DOUBLE AS order_sales,
    (sign(s) * ((abs(s) * 1000000)::HUGEINT * 200 + n * 1000000) // (2 * n * 1000000))::DOUBLE / 100 AS avg_sales
  FROM sales_lines l JOIN sales_customers c ON l.customer_id = c.customer_id, stats
  WHERE l.sales::DECIMAL(20,6) * n > s
)
SELECT * FROM result
