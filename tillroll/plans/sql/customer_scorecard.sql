-- with: normalized_sales
profits AS (SELECT customer_id, round(sum(profit::DECIMAL(20,6)), 2) AS profit FROM sales_lines GROUP BY customer_id),
result AS (
  SELECT rank() OVER (ORDER BY r.total DESC NULLS FIRST)::INTEGER AS sales_rank,
    r.customer_id, r.customer_name, r.segment, r.region, r.total::DOUBLE AS total_sales,
    p.profit::DOUBLE AS total_profit, r.total_orders
  FROM customer_rows r JOIN profits p ON p.customer_id = r.customer_id
)
SELECT * FROM result
