SELECT category, region, count(order_id) AS total_orders,
  round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS total_sales,
  round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS total_profit,
  CASE WHEN count(discount) = 0 THEN NULL ELSE
    (sign(sum(discount::DECIMAL(20,6))) * ((abs(sum(discount::DECIMAL(20,6)) * 1000000)::HUGEINT * 2000 + count(discount) * 1000000) // (2 * count(discount) * 1000000)))::DOUBLE / 1000 END AS avg_discount
FROM flat_sales WHERE sales > 0 GROUP BY category, region ORDER BY category, region
