-- with: clean_shop
cancelled AS (SELECT order_id FROM clean_orders WHERE status = 'CANCELLED'),
line_counts AS (SELECT order_id, count(*) AS n FROM facts GROUP BY order_id),
remaining AS (SELECT * FROM facts f WHERE NOT EXISTS (SELECT 1 FROM cancelled c WHERE c.order_id = f.order_id)),
result AS (
  SELECT 'orders' AS table_name, c.order_id AS key_value, 'deleted' AS outcome, coalesce(n, 0) AS dependents_deleted
  FROM cancelled c LEFT JOIN line_counts l ON l.order_id = c.order_id
  UNION ALL
  SELECT 'products', p.product_id,
    CASE WHEN EXISTS (SELECT 1 FROM remaining r WHERE r.product_id = p.product_id) THEN 'blocked' ELSE 'deleted' END, 0
  FROM kept_products p WHERE p.category = 'Toys'
)
SELECT * FROM result
