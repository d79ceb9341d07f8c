-- with: clean_shop
daily AS (SELECT region_code, order_ts::DATE AS order_day, sum(net) AS d FROM facts GROUP BY ALL),
win AS (
  SELECT a.region_code, a.order_day, a.d, sum(b.d) AS s, count(*) AS n
  FROM daily a JOIN daily b ON a.region_code = b.region_code AND b.order_day BETWEEN a.order_day - 6 AND a.order_day
  GROUP BY ALL
)
SELECT region_code, order_day, round(d, 2)::DOUBLE AS daily_revenue,
  (sign(s) * ((abs(s) * 10000000000)::HUGEINT * 200 + n * 10000000000) // (2 * n * 10000000000))::DOUBLE / 100 AS moving_avg
FROM win ORDER BY region_code, order_day
