-- with: enriched_sales
result AS (SELECT * FROM profitable)
SELECT * FROM result
