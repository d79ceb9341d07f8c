-- with: clean_flat
result AS (
  SELECT segment, count(order_id) AS Total_Orders,
    round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Sales,
    (sign(sum(sales::DECIMAL(20,6))) * ((abs(sum(sales::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(sales) * 1000000) // (2 * count(sales) * 1000000)))::DOUBLE / 100 AS Avg_Sales,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit
  FROM clean GROUP BY segment
)
SELECT * FROM result ORDER BY Total_Sales DESC
