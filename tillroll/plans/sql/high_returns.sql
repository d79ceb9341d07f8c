-- with: clean_shop
result AS (
  SELECT product_id, product_name, category,
    sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END)::BIGINT AS total_purchased,
    sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END)::BIGINT AS total_returned
  FROM facts GROUP BY ALL
)
SELECT * FROM result WHERE total_returned > total_purchased
