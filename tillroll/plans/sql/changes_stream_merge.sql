WITH master AS (
  SELECT DISTINCT customer_id, name, email, city, status, updated_at FROM customer_master
),
one_per_key AS (
  SELECT * FROM master
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC, email DESC, city DESC, status DESC) = 1
),
staged AS (
  SELECT *, 0 AS b FROM one_per_key WHERE email IS NOT NULL
  UNION ALL
  SELECT DISTINCT customer_id, name, email, city, status, updated_at, batch_id FROM customer_updates
)
SELECT customer_id, name, email, city, status, updated_at FROM staged
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY b DESC) = 1
