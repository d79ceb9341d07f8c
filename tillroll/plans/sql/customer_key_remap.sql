-- with: clean_shop
result AS (
  SELECT order_id, customer_id AS old_customer_id, regexp_replace(customer_id, '^CUST(\d+)$', 'C\1') AS customer_id
  FROM clean_orders
)
SELECT * FROM result
