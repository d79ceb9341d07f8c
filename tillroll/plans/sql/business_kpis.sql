-- with: summary_lines
result AS (
  SELECT round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS Total_Revenue,
    round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS Total_Profit,
    (sign(sum(sales::DECIMAL(20,6))) * ((abs(sum(sales::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(sales) * 1000000) // (2 * count(sales) * 1000000)))::DOUBLE / 100 AS Avg_Order_Value,
    CASE WHEN count(margin_cents) = 0 THEN NULL ELSE
      (sign(sum(margin_cents)) * ((abs(sum(margin_cents)) * 2 + count(margin_cents)) // (2 * count(margin_cents))))::DOUBLE / 100 END AS Avg_Profit_Margin_Pct,
    (sign(sum(discount::DECIMAL(20,6))) * ((abs(sum(discount::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(discount) * 1000000) // (2 * count(discount) * 1000000)))::DOUBLE / 100 AS Avg_Discount,
    CASE WHEN count(ship_days) = 0 THEN NULL ELSE
      (sign(sum(ship_days)) * ((abs(sum(ship_days))::HUGEINT * 20 + count(ship_days)) // (2 * count(ship_days))))::DOUBLE / 10 END AS Avg_Shipping_Days,
    sum(quantity)::BIGINT AS Total_Units_Sold
  FROM lines
)
SELECT * FROM result
