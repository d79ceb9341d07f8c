-- with: clean_shop
v AS (SELECT customer_id, round(sum(net), 2) AS revenue FROM facts GROUP BY ALL),
c AS (
  SELECT customer_id, revenue,
    sum(revenue) OVER (ORDER BY revenue DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    sum(revenue) OVER () AS total
  FROM v
)
SELECT customer_id, revenue::DOUBLE AS revenue, cum::DOUBLE AS cumulative_revenue,
  CASE WHEN total = 0 THEN NULL ELSE
    (sign((cum * 100)::HUGEINT * (total * 100)::HUGEINT) *
     ((abs((cum * 100)::HUGEINT) * 20000 + abs((total * 100)::HUGEINT)) // (2 * abs((total * 100)::HUGEINT))))::DOUBLE / 100 END AS cumulative_percent
FROM c ORDER BY revenue DESC
