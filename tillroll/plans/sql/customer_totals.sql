-- with: normalized_sales
result AS (SELECT customer_id, customer_name, segment, region, total::DOUBLE AS total_sales, total_orders FROM customer_rows)
SELECT * FROM result ORDER BY total_sales DESC NULLS LAST
