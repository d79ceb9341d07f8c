-- with: clean_shop
latest AS (SELECT max(order_ts)::DATE AS l FROM clean_orders),
cutoff AS (SELECT (date_trunc('month', l) - INTERVAL 12 MONTH + (day(l) - 1) * INTERVAL 1 DAY)::TIMESTAMP AS c FROM latest),
result AS (
  SELECT strftime(order_ts, '%Y-%m') AS order_month, count(DISTINCT order_id) AS total_orders
  FROM clean_orders, cutoff WHERE order_ts >= c GROUP BY 1
)
SELECT * FROM result ORDER BY order_month DESC
