-- with: clean_flat
result AS (
  SELECT region, count(order_id) AS Total_Orders,
    round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Sales,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit,
    sum(quantity)::BIGINT AS Total_Units
  FROM clean GROUP BY region
)
SELECT * FROM result ORDER BY Total_Sales DESC
