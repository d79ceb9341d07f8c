-- with: normalized_sales
joined AS (
  SELECT l.customer_id, c.customer_name, c.segment, c.region, l.order_id, l.row_id, l.order_date, l.sales
  FROM sales_lines l JOIN sales_customers c ON l.customer_id = c.customer_id
)
SELECT customer_id, customer_name, order_id, row_id, order_date, round(sales::DECIMAL(20,6), 2)::DOUBLE AS sales,
  row_number() OVER (PARTITION BY customer_id ORDER BY sales DESC NULLS LAST, row_id NULLS FIRST,
    region NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST)::INTEGER AS order_rank_within_customer
FROM joined
