-- with: normalized_sales
ranked AS (
  SELECT rank() OVER (ORDER BY total DESC NULLS FIRST)::INTEGER AS rank,
    customer_id, customer_name, segment, region, total::DOUBLE AS total_sales
  FROM customer_rows
)
SELECT * FROM ranked
ORDER BY rank, customer_id NULLS FIRST, region NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST LIMIT 5
