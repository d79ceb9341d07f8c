-- with: clean_shop
cur AS (SELECT * FROM facts WHERE order_ts >= TIMESTAMP '2025-03-01' AND order_ts < TIMESTAMP '2025-04-01'),
per AS (SELECT product_id, product_name, sum(quantity)::BIGINT AS qty_sold, round(sum(net), 2)::DOUBLE AS prod_rev FROM cur GROUP BY ALL)
SELECT * FROM per ORDER BY qty_sold DESC, product_id LIMIT 3
