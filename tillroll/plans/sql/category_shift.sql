-- with: clean_shop
r AS (
  SELECT DISTINCT customer_id,
    first_value(category) OVER w AS first_category, last_value(category) OVER w AS last_category
  FROM facts
  WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, item_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT *, CASE WHEN first_category = last_category THEN 'No' ELSE 'Yes' END AS category_shift FROM r ORDER BY customer_id
