-- with: clean_shop
result AS (
  SELECT c.customer_id, c.customer_name, c.email FROM kept_customers c
  WHERE EXISTS (SELECT 1 FROM clean_orders o WHERE o.customer_id = c.customer_id)
    AND NOT EXISTS (SELECT 1 FROM clean_orders o WHERE o.customer_id = c.customer_id AND o.status = 'DELIVERED')
)
SELECT * FROM result ORDER BY customer_id
