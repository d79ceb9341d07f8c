SELECT category, sum(quantity)::BIGINT AS total_quantity,
  round(sum(profit::DECIMAL(20,6)), 2)::DOUBLE AS total_profit,
  round(sum(sales::DECIMAL(20,6)), 2)::DOUBLE AS total_sales,
  CASE WHEN count(sales) = 0 THEN NULL ELSE
    (sign(sum(sales::DECIMAL(20,6))) * ((abs(sum(sales::DECIMAL(20,6)) * 1000000)::HUGEINT * 200 + count(sales) * 1000000) // (2 * count(sales) * 1000000)))::DOUBLE / 100 END AS avg_sales
FROM flat_sales GROUP BY category
