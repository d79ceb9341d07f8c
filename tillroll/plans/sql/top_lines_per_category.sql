WITH ranked AS (
  SELECT category, product_name, sales, profit,
    rank() OVER (PARTITION BY category ORDER BY sales DESC NULLS LAST)::INTEGER AS rank_in_category
  FROM flat_sales WHERE profit > 0
)
SELECT * FROM ranked WHERE rank_in_category <= 3
