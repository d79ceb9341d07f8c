WITH one_per_key AS (
  SELECT DISTINCT customer_id, name, email, city, status, updated_at FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, name DESC, email DESC, city DESC, status DESC) = 1
),
versions AS (
  SELECT *, NULL::INTEGER AS batch_id, updated_at AS valid_from FROM one_per_key WHERE email IS NOT NULL
  UNION ALL
  SELECT DISTINCT customer_id, name, email, city, status, updated_at, batch_id, DATE '2026-01-01' + 14 * (batch_id - 1) FROM customer_updates
)
SELECT customer_id, row_number() OVER w AS version, batch_id, name, email, city, status, updated_at, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id NULLS FIRST)
