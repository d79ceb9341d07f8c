-- with: normalized_sales
result AS (
  SELECT customer_id, customer_name, segment, region, total_orders AS order_count, total::DOUBLE AS total_sales
  FROM customer_rows WHERE total_orders = 1
)
SELECT * FROM result ORDER BY total_sales DESC NULLS LAST
