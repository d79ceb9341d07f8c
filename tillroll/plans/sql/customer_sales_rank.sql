-- with: normalized_sales
result AS (
  SELECT rank() OVER (ORDER BY total DESC NULLS FIRST)::INTEGER AS sales_rank,
    customer_id, customer_name, segment, region, total::DOUBLE AS total_sales
  FROM customer_rows
)
SELECT * FROM result
