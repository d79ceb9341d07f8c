WITH sales_customers AS (SELECT DISTINCT customer_id, customer_name, segment, region FROM flat_sales),
sales_lines AS (
  SELECT DISTINCT row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, quantity, discount, profit
  FROM flat_sales
),
totals AS (
  SELECT customer_id, round(sum(sales::DECIMAL(20,6)), 2) AS total, count(DISTINCT order_id) AS total_orders
  FROM sales_lines GROUP BY customer_id
),
customer_rows AS (
  SELECT c.customer_id, c.customer_name, c.segment, c.region, t.total, t.total_orders
  FROM sales_customers c JOIN totals t ON c.customer_id = t.customer_id
)
