-- with: clean_shop
result AS (SELECT order_id, customer_id, order_ts FROM ord_ts WHERE order_ts <= TIMESTAMP '2026-06-30 23:59:59')
SELECT * FROM result
