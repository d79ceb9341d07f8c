-- with: clean_shop
m AS (SELECT year(order_ts) AS y, month(order_ts) AS mo, round(sum(net), 2) AS r FROM facts GROUP BY ALL),
p AS (SELECT *, lag(r) OVER (PARTITION BY mo ORDER BY y) AS prev FROM m),
g AS (
  SELECT *, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE
    sign(((r - prev) * 100)::HUGEINT * (prev * 100)::HUGEINT) *
    ((abs(((r - prev) * 100)::HUGEINT) * 20000 + abs((prev * 100)::HUGEINT)) // (2 * abs((prev * 100)::HUGEINT))) END AS k
  FROM p
)
SELECT y::INTEGER AS year, lpad(mo::VARCHAR, 2, '0') AS month, r::DOUBLE AS revenue,
  coalesce(prev, 0)::DOUBLE AS prev_year_revenue,
  CASE WHEN k IS NULL THEN 'N/A' ELSE regexp_replace(printf('%.2f', k / 100.0), '(\.\d)0$', '\1') || '%' END AS yoy_growth_percent
FROM g ORDER BY year DESC, month DESC
