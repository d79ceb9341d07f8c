-- with: clean_shop
result AS (
  SELECT order_id, order_date, order_ts,
    CASE WHEN order_date IS NULL THEN false
         ELSE order_ts IS NULL OR order_date <> strftime(order_ts, '%Y-%m-%d %H:%M:%S') END AS changed
  FROM ord_ts
)
SELECT * FROM result
