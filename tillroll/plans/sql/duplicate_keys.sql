WITH keys AS (
  SELECT 'flat_sales' AS table_name, order_id AS key_value FROM flat_sales WHERE order_id IS NOT NULL
  UNION ALL
  SELECT 'customer_master', customer_id::VARCHAR FROM customer_master WHERE customer_id IS NOT NULL
)
SELECT table_name, key_value, count(*) AS copies FROM keys GROUP BY ALL HAVING count(*) >= 2
ORDER BY copies DESC, key_value
