-- with: clean_flat
result AS (
  SELECT row_id, order_id, customer_name, category, region, sales, profit FROM clean WHERE sales > 1000
)
SELECT * FROM result ORDER BY sales DESC, row_id LIMIT 10
