-- with: clean_shop
result AS (
  SELECT customer_id, customer_name, customer_type, round(sum(net), 2)::DOUBLE AS total_order_value
  FROM facts GROUP BY ALL
)
SELECT * FROM result ORDER BY total_order_value DESC, customer_id LIMIT 10
