WITH cust AS (SELECT DISTINCT * FROM shop_customers),
kept_customers AS (
  SELECT * FROM cust
  WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL
    AND registration_date IS NOT NULL AND customer_type IN ('REGULAR', 'PREMIUM', 'VIP')
),
prod AS (SELECT DISTINCT * FROM shop_products),
kept_products AS (
  SELECT product_id,
    array_to_string(list_transform(
      regexp_extract_all(regexp_replace(product_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'),
      lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS product_name,
    category, subcategory, cost_price
  FROM prod
  WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
    AND subcategory IS NOT NULL AND cost_price IS NOT NULL AND cost_price >= 0
),
ord AS (SELECT DISTINCT * FROM shop_orders),
ord_trim AS (
  SELECT *, regexp_replace(order_date, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS t FROM ord
),
ord_ts AS (
  SELECT * EXCLUDE (t), CASE
    WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(t, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(t, '%d-%m-%Y')
    WHEN regexp_full_match(t, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(t, '%Y-%m-%d')
  END AS order_ts
  FROM ord_trim
),
clean_orders AS (
  SELECT o.order_id, o.customer_id, o.order_ts, o.status, o.region_code, c.customer_name, c.customer_type
  FROM ord_ts o JOIN kept_customers c ON o.customer_id = c.customer_id
  WHERE o.order_id IS NOT NULL AND NOT regexp_full_match(o.customer_id, '[\t\n\x0B\f\r\x{85}\p{Z}]*')
    AND o.order_ts IS NOT NULL AND o.order_ts <= TIMESTAMP '2026-06-30 23:59:59'
    AND o.status IN ('PLACED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURNED') AND o.region_code IS NOT NULL
),
lin AS (SELECT DISTINCT * FROM order_lines),
facts AS (
  SELECT l.item_id, l.order_id, o.customer_id, o.customer_name, o.customer_type, o.order_ts, o.status, o.region_code,
    l.product_id, p.product_name, p.category, l.quantity, l.unit_price, l.discount_percent,
    l.quantity::DECIMAL(10,0) * l.unit_price::DECIMAL(16,4) * (1 - l.discount_percent::DECIMAL(9,4) * 0.01)::DECIMAL(10,6) AS net
  FROM lin l JOIN clean_orders o ON l.order_id = o.order_id JOIN kept_products p ON l.product_id = p.product_id
  WHERE l.item_id IS NOT NULL AND l.quantity IS NOT NULL AND l.unit_price IS NOT NULL
    AND l.discount_percent IS NOT NULL AND l.unit_price >= 0 AND l.discount_percent BETWEEN 0 AND 100
)
