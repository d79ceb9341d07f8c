WITH emptied AS (
  SELECT row_id, nullif(order_id, '') AS order_id, nullif(order_date, '') AS order_date, nullif(ship_date, '') AS ship_date,
    nullif(ship_mode, '') AS ship_mode, nullif(customer_id, '') AS customer_id, nullif(customer_name, '') AS customer_name,
    nullif(segment, '') AS segment, nullif(country, '') AS country, nullif(city, '') AS city, nullif(state, '') AS state,
    nullif(postal_code, '') AS postal_code, nullif(region, '') AS region, nullif(product_id, '') AS product_id,
    nullif(category, '') AS category, nullif(sub_category, '') AS sub_category, nullif(product_name, '') AS product_name,
    sales, quantity, discount, profit
  FROM flat_sales
)
SELECT *, count(*) AS copies FROM emptied GROUP BY ALL
