WITH deduped AS (SELECT DISTINCT * FROM flat_sales),
filled AS (
  SELECT * REPLACE (
      coalesce(sales, 0) AS sales, coalesce(profit, 0) AS profit, coalesce(discount, 0) AS discount,
      coalesce(quantity, 0) AS quantity, coalesce(region, 'Unknown') AS region, coalesce(category, 'Unknown') AS category,
      coalesce(segment, 'Unknown') AS segment, coalesce(ship_mode, 'Unknown') AS ship_mode,
      coalesce(sub_category, 'Unknown') AS sub_category)
  FROM deduped
),
lines AS (
  SELECT *,
    CASE WHEN sales = 0 THEN NULL ELSE
      sign((profit::DECIMAL(20,6) * 1000000)::HUGEINT * (sales::DECIMAL(20,6) * 1000000)::HUGEINT) *
      ((abs((profit::DECIMAL(20,6) * 1000000)::HUGEINT) * 20000 + abs((sales::DECIMAL(20,6) * 1000000)::HUGEINT))
        // (2 * abs((sales::DECIMAL(20,6) * 1000000)::HUGEINT))) END AS margin_cents,
    datediff('day', try_strptime(order_date, '%m/%d/%Y'), try_strptime(ship_date, '%m/%d/%Y')) AS ship_days
  FROM filled
)
