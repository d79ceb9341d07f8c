-- with: clean_flat
result AS (
  SELECT min(ship_days)::INTEGER AS Min_Shipping_Days, max(ship_days)::INTEGER AS Max_Shipping_Days,
    CASE WHEN count(ship_days) = 0 THEN NULL ELSE
      (sign(sum(ship_days)) * ((abs(sum(ship_days))::HUGEINT * 200 + count(ship_days)) // (2 * count(ship_days))))::DOUBLE / 100 END AS Avg_Shipping_Days
  FROM clean
)
SELECT * FROM result
