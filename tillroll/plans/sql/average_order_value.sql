-- with: clean_shop
m AS (SELECT strftime(order_ts, '%Y-%m') AS order_month, sum(net) AS s, count(DISTINCT order_id) AS orders FROM facts GROUP BY 1)
SELECT order_month, round(s, 2)::DOUBLE AS revenue, orders,
  (sign(s) * ((abs(s) * 10000000000)::HUGEINT * 200 + orders * 10000000000) // (2 * orders * 10000000000))::DOUBLE / 100 AS avg_order_value
FROM m ORDER BY order_month
