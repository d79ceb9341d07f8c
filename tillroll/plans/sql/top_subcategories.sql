-- with: clean_flat
result AS (
  SELECT category, sub_category,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit,
    round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Sales,
    count(order_id) AS Order_Count
  FROM clean GROUP BY category, sub_category
)
SELECT * FROM result ORDER BY Total_Profit DESC, category, sub_category LIMIT 10
