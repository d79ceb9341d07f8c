-- with: normalized_sales
bench AS (SELECT sum(total) AS s, count(total) AS n FROM totals),
result AS (
  SELECT r.customer_id, r.customer_name, r.segment, r.region, r.total::DOUBLE AS total_sales,
    (sign(s) * ((abs(s) * 100)::HUGEINT * 200 + n * 100) // (2 * n * 100))::DOUBLE / 100 AS avg_benchmark
  FROM customer_rows r, bench WHERE r.total * n > s
)
SELECT * FROM result ORDER BY total_sales DESC
