-- with: clean_shop
result AS (
  SELECT order_ts::DATE AS order_day, region_code, category, count(*) AS lines, sum(quantity)::BIGINT AS units,
    round(sum(net), 2)::DOUBLE AS revenue
  FROM facts GROUP BY ALL
)
SELECT * FROM result
