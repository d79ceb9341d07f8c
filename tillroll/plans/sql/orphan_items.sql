WITH present AS (
  SELECT DISTINCT order_id FROM shop_orders
  WHERE NOT (customer_id IS NULL OR regexp_full_match(customer_id, '[\t\n\x0B\f\r\x{85}\p{Z}]*'))
),
l AS (SELECT DISTINCT item_id, order_id, product_id FROM order_lines)
SELECT item_id, 'missing order' AS reason, order_id, product_id FROM l
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.order_id = l.order_id)
UNION
SELECT item_id, 'missing product', order_id, product_id FROM l
WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = l.product_id)
