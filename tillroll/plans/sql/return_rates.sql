-- with: clean_shop
per AS (
  SELECT category,
    sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END)::BIGINT AS items_purchased,
    sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END)::BIGINT AS items_returned
  FROM facts GROUP BY category
)
SELECT *, CASE WHEN items_purchased = 0 THEN NULL
  ELSE ((items_returned::HUGEINT * 20000 + items_purchased) // (2 * items_purchased))::DOUBLE / 100 END AS return_rate_percent
FROM per ORDER BY return_rate_percent DESC NULLS LAST
