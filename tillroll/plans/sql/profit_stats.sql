-- with: clean_flat
result AS (
  SELECT round(min(profit::DECIMAL(20,6)), 2)::DOUBLE AS Min_Profit,
    round(max(profit::DECIMAL(20,6)), 2)::DOUBLE AS Max_Profit,
    (sign(sum(profit::DECIMAL(20,6))) * ((abs(sum(profit::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(profit) * 1000000) // (2 * count(profit) * 1000000)))::DOUBLE / 100 AS Avg_Profit,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit
  FROM clean
)
SELECT * FROM result
