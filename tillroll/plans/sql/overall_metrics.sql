-- with: clean_flat
result AS (
  SELECT
    round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Sales,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit,
    (sign(sum(sales::DECIMAL(20,6))) * ((abs(sum(sales::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(sales) * 1000000) // (2 * count(sales) * 1000000)))::DOUBLE / 100 AS Avg_Sales_Per_Order,
    (sign(sum(profit::DECIMAL(20,6))) * ((abs(sum(profit::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(profit) * 1000000) // (2 * count(profit) * 1000000)))::DOUBLE / 100 AS Avg_Profit_Per_Order,
    (sign(sum(discount::DECIMAL(20,6))) * ((abs(sum(discount::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(discount) * 1000000) // (2 * count(discount) * 1000000)))::DOUBLE / 100 AS Avg_Discount,
    min(sales) AS Min_Sales, max(sales) AS Max_Sales, sum(quantity)::BIGINT AS Total_Units_Sold
  FROM clean
)
SELECT * FROM result
