WITH deduped AS (SELECT DISTINCT * FROM flat_sales),
clean AS (
  SELECT row_id, order_id, order_date, ship_date,
    CASE WHEN coalesce(ship_mode, 'Unknown') = '' THEN 'Unknown' ELSE coalesce(ship_mode, 'Unknown') END AS ship_mode,
    customer_id, customer_name,
    CASE WHEN coalesce(segment, 'Unknown') = '' THEN 'Unknown' ELSE coalesce(segment, 'Unknown') END AS segment,
    country, city, state, postal_code,
    CASE WHEN coalesce(region, 'Unknown') = '' THEN 'Unknown' ELSE coalesce(region, 'Unknown') END AS region,
    product_id,
    CASE WHEN coalesce(category, 'Unknown') = '' THEN 'Unknown' ELSE coalesce(category, 'Unknown') END AS category,
    coalesce(sub_category, 'Unknown') AS sub_category, product_name,
    coalesce(sales, 0) AS sales, coalesce(quantity, 0) AS quantity,
    coalesce(discount, 0) AS discount, coalesce(profit, 0) AS profit,
    datediff('day', try_strptime(order_date, '%m/%d/%Y'), try_strptime(ship_date, '%m/%d/%Y')) AS ship_days
  FROM deduped
)
