-- with: clean_shop
v AS (SELECT customer_id, round(sum(net), 2) AS total_value FROM facts GROUP BY ALL),
t AS (SELECT customer_id, total_value::DOUBLE AS total_value,
        ntile(4) OVER (ORDER BY total_value DESC, customer_id)::INTEGER AS quartile FROM v)
SELECT *, CASE quartile WHEN 1 THEN 'Platinum' WHEN 2 THEN 'Gold' WHEN 3 THEN 'Silver' ELSE 'Bronze' END AS quartile_label FROM t
