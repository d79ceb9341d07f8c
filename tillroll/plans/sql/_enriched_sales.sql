WITH parsed AS (
  SELECT *, try_strptime(order_date, '%m/%d/%Y')::DATE AS od, try_strptime(ship_date, '%m/%d/%Y')::DATE AS sd,
    (profit::DECIMAL(20,6) * 1000000)::HUGEINT AS p6, (sales::DECIMAL(20,6) * 1000000)::HUGEINT AS s6
  FROM flat_sales
),
enriched AS (
  SELECT row_id, order_id, od AS order_date, sd AS ship_date, ship_mode, customer_id, customer_name, segment, country, city,
    state, postal_code, region, product_id, category, sub_category, product_name, sales, quantity,
    coalesce(discount, 0) AS discount, coalesce(profit, 0) AS profit,
    CASE WHEN s6 IS NULL OR s6 = 0 OR p6 IS NULL THEN NULL
      ELSE (sign(p6 * s6) * ((abs(p6) * 20000 + abs(s6)) // (2 * abs(s6))))::DOUBLE / 100 END AS profit_margin,
    datediff('day', od, sd)::INTEGER AS days_to_ship,
    CASE WHEN sales >= 1000 THEN 'High' WHEN sales >= 300 THEN 'Medium' ELSE 'Low' END AS revenue_band,
    year(od)::INTEGER AS order_year
  FROM parsed
),
profitable AS (SELECT * FROM enriched WHERE profit > 0 AND discount <= 0.3)
