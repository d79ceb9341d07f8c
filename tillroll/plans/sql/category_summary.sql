-- with: clean_flat
result AS (
  SELECT category,
    count(order_id) AS Total_Orders,
    round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Sales,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit,
    (sign(sum(sales::DECIMAL(20,6))) * ((abs(sum(sales::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(sales) * 1000000) // (2 * count(sales) * 1000000)))::DOUBLE / 100 AS Avg_Sales,
    (sign(sum(discount::DECIMAL(20,6))) * ((abs(sum(discount::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(discount) * 1000000) // (2 * count(discount) * 1000000)))::DOUBLE / 100 AS Avg_Discount
  FROM clean GROUP BY category
)
SELECT * FROM result ORDER BY Total_Sales DESC
