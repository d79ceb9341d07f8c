-- with: clean_flat
per_region AS (
  SELECT region,
    (sign(sum(sales::DECIMAL(20,6))) * ((abs(sum(sales::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(sales) * 1000000) // (2 * count(sales) * 1000000)))::DOUBLE / 100 AS Avg_Sales
  FROM clean GROUP BY region
)
SELECT * FROM per_region WHERE Avg_Sales > 200 ORDER BY Avg_Sales DESC
