-- with: clean_shop
counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM shop_customers) AS raw_rows,
    (SELECT count(*) FROM cust) AS distinct_rows, (SELECT count(*) FROM kept_customers) AS kept_rows
  UNION ALL SELECT 'products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM prod), (SELECT count(*) FROM kept_products)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM ord), (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM lin), (SELECT count(*) FROM facts)
)
SELECT table_name, raw_rows, raw_rows - distinct_rows AS repeated_rows, kept_rows, distinct_rows - kept_rows AS quarantined_rows
FROM counts
