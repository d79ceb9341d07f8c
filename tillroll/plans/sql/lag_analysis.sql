-- with: clean_shop
lagged AS (
  SELECT customer_id, order_id, order_ts,
    lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS previous_order_date
  FROM clean_orders
),
gaps AS (
  SELECT *, CASE WHEN previous_order_date IS NULL THEN NULL ELSE
    sign(date_diff('second', previous_order_date, order_ts)) *
    ((abs(date_diff('second', previous_order_date, order_ts))::HUGEINT * 200 + 86400) // 172800) END AS k
  FROM lagged
),
per AS (SELECT customer_id AS cid, sum(k) AS ks, count(k) AS n FROM gaps GROUP BY 1)
SELECT customer_id, order_id, order_ts AS order_date, previous_order_date, k::DOUBLE / 100 AS days_gap,
  CASE WHEN n = 0 THEN NULL ELSE (sign(ks) * ((abs(ks) * 2 + n) // (2 * n)))::DOUBLE / 100 END AS avg_gap,
  CASE WHEN n > 0 AND ks > 3000 * n THEN 'At Risk' ELSE 'Active' END AS risk_status
FROM gaps JOIN per ON customer_id = cid
