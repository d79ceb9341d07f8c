-- with: clean_flat
result AS (
  SELECT ship_mode, count(order_id) AS Total_Orders,
    CASE WHEN count(ship_days) = 0 THEN NULL ELSE
      (sign(sum(ship_days)) * ((abs(sum(ship_days))::HUGEINT * 200 + count(ship_days)) // (2 * count(ship_days))))::DOUBLE / 100 END AS Avg_Ship_Days,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit
  FROM clean GROUP BY ship_mode
)
SELECT * FROM result ORDER BY Avg_Ship_Days
