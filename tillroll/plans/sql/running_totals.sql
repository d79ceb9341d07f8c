-- with: clean_shop
daily AS (SELECT region_code, order_ts::DATE AS order_date, round(sum(net), 2) AS d FROM facts GROUP BY ALL)
SELECT region_code, order_date, d::DOUBLE AS daily_revenue,
  sum(d) OVER (PARTITION BY region_code ORDER BY order_date)::DOUBLE AS running_total
FROM daily ORDER BY region_code, order_date
