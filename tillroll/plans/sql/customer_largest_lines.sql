-- with: normalized_sales
top AS (SELECT customer_id, max(sales) AS m FROM sales_lines GROUP BY customer_id),
result AS (
  SELECT l.customer_id, c.customer_name, c.segment, l.row_id, l.order_id,
    round(l.sales::DECIMAL(20,6), 2)::DOUBLE AS highest_order_value, l.order_date
  FROM sales_lines l JOIN top t ON l.customer_id = t.customer_id AND l.sales = t.m
  JOIN sales_customers c ON c.customer_id = l.customer_id
)
SELECT * FROM result ORDER BY highest_order_value DESC
