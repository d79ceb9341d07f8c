-- with: clean_shop
o AS (SELECT *, order_ts >= TIMESTAMP '2025-03-01' AS cur FROM clean_orders
      WHERE order_ts >= TIMESTAMP '2025-01-29' AND order_ts < TIMESTAMP '2025-04-01'),
f AS (SELECT *, order_ts >= TIMESTAMP '2025-03-01' AS cur FROM facts
      WHERE order_ts >= TIMESTAMP '2025-01-29' AND order_ts < TIMESTAMP '2025-04-01'),
vals AS (
  SELECT 'Total Orders' AS metric, 0 AS pos,
    (SELECT count(DISTINCT order_id) FROM o WHERE NOT cur)::DECIMAL(38,2) AS prev,
    (SELECT count(DISTINCT order_id) FROM o WHERE cur)::DECIMAL(38,2) AS now
  UNION ALL
  SELECT 'Total Revenue', 1, coalesce((SELECT round(sum(net), 2) FROM f WHERE NOT cur), 0)::DECIMAL(38,2),
    coalesce((SELECT round(sum(net), 2) FROM f WHERE cur), 0)::DECIMAL(38,2)
  UNION ALL
  SELECT 'Unique Customers', 2,
    (SELECT count(DISTINCT customer_id) FROM o WHERE NOT cur AND trim(customer_id) <> '')::DECIMAL(38,2),
    (SELECT count(DISTINCT customer_id) FROM o WHERE cur AND trim(customer_id) <> '')::DECIMAL(38,2)
),
k AS (
  SELECT *, CASE WHEN prev = 0 THEN NULL ELSE
    sign(((now - prev) * 100)::HUGEINT * (prev * 100)::HUGEINT) *
    ((abs(((now - prev) * 100)::HUGEINT) * 20000 + abs((prev * 100)::HUGEINT)) // (2 * abs((prev * 100)::HUGEINT))) END AS k
  FROM vals
)
SELECT metric, prev::DOUBLE AS previous_period, now::DOUBLE AS current_period,
  CASE WHEN k IS NULL THEN 'N/A' ELSE (CASE WHEN k >= 0 THEN '+' ELSE '' END) || printf('%.2f', k / 100.0) || '%' END AS pct_change
FROM k ORDER BY pos
