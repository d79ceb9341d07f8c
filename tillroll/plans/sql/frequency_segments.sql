-- with: clean_shop
per AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, max(order_ts) AS last_order
  FROM clean_orders WHERE order_ts <= TIMESTAMP '2026-06-30 23:59:59' GROUP BY 1
)
SELECT customer_id, orders,
  CASE WHEN orders = 1 THEN 'One-time' WHEN orders <= 9 THEN 'Repeat' ELSE 'Frequent' END AS frequency_segment,
  last_order, date_diff('second', last_order, TIMESTAMP '2026-06-30 23:59:59') > 90 * 86400 AS churned
FROM per
