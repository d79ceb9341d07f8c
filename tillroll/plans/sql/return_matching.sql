-- with: clean_shop
moves AS (
  SELECT item_id, customer_id, product_id, quantity, unit_price * (1 - discount_percent / 100) AS price,
    row_number() OVER (PARTITION BY customer_id, product_id ORDER BY order_ts, item_id, quantity, unit_price, discount_percent) AS place,
    sum(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY order_ts, item_id, quantity, unit_price, discount_percent ROWS UNBOUNDED PRECEDING) AS balance
  FROM facts WHERE quantity <> 0
),
-- Each unit is a row: bought units queue up, and returned units that find one take them in turn.
shortfalls AS (
  SELECT *, greatest(0, -min(balance) OVER w) AS short, greatest(0, -coalesce(min(balance) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS short_before
  FROM moves WINDOW w AS (PARTITION BY customer_id, product_id ORDER BY place)
),
bought AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY place) AS turn
  FROM moves, unnest(range(quantity::BIGINT)) WHERE quantity > 0
),
returned AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, product_id ORDER BY place) AS turn
  FROM shortfalls, unnest(range((-quantity - (short - short_before))::BIGINT)) WHERE quantity < 0
),
result AS (
  SELECT r.item_id AS return_item_id, b.item_id AS purchase_item_id, customer_id, product_id, count(*) AS units,
    count(*) * any_value(r.price) AS refund, count(*) * any_value(b.price) AS paid
  FROM returned r JOIN bought b USING (customer_id, product_id, turn) GROUP BY ALL
  UNION ALL
  SELECT item_id, NULL, customer_id, product_id, (short - short_before)::BIGINT, (short - short_before) * price, NULL
  FROM shortfalls WHERE short > short_before
)
SELECT * FROM result
