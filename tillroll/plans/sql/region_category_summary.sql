-- with: summary_lines
result AS (
  SELECT region, category, count(order_id) AS Total_Orders,
    round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Sales,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit,
    CASE WHEN count(margin_cents) = 0 THEN NULL ELSE
      (sign(sum(margin_cents)) * ((abs(sum(margin_cents)) * 2 + count(margin_cents)) // (2 * count(margin_cents))))::DOUBLE / 100 END AS Avg_Profit_Margin_Pct,
    CASE WHEN count(ship_days) = 0 THEN NULL ELSE
      (sign(sum(ship_days)) * ((abs(sum(ship_days))::HUGEINT * 20 + count(ship_days)) // (2 * count(ship_days))))::DOUBLE / 10 END AS Avg_Shipping_Days
  FROM lines GROUP BY region, category
)
SELECT * FROM result ORDER BY Total_Sales DESC
