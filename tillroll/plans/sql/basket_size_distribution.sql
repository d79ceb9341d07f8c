-- with: clean_shop
per_order AS (SELECT order_id, count(DISTINCT product_id) AS basket_size, count(*) AS lines FROM facts GROUP BY order_id)
SELECT basket_size::INTEGER AS basket_size, count(*) AS orders, sum(lines)::BIGINT AS lines,
  sum(basket_size * (basket_size - 1) // 2)::BIGINT AS product_pairs
FROM per_order GROUP BY basket_size ORDER BY basket_size
