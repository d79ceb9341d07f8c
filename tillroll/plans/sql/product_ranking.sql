-- with: clean_shop
per AS (SELECT category, product_name, round(sum(net), 2) AS r FROM facts GROUP BY ALL)
SELECT category, product_name, r::DOUBLE AS total_revenue,
  dense_rank() OVER (PARTITION BY category ORDER BY r DESC)::INTEGER AS rank_in_category
FROM per ORDER BY category, rank_in_category
