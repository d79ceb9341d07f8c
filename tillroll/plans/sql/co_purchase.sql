-- with: clean_shop
pairs AS (
  SELECT x.product_name AS product_a, y.product_name AS product_b
  FROM facts x JOIN facts y
    ON x.order_id = y.order_id AND x.product_id < y.product_id AND x.product_name <> y.product_name
)
SELECT product_a, product_b, count(*) AS times_bought_together FROM pairs GROUP BY ALL
ORDER BY times_bought_together DESC, product_a, product_b
