-- with: clean_shop
cm AS (SELECT customer_id, strftime(order_ts, '%Y-%m') AS order_month, sum(net) AS s FROM facts GROUP BY ALL),
tiered AS (SELECT *, CASE WHEN s > 10000 THEN 'High' WHEN s >= 5000 THEN 'Medium' ELSE 'Low' END AS spend_tier FROM cm)
SELECT order_month, spend_tier, count(DISTINCT customer_id) AS customer_count, round(sum(s), 2)::DOUBLE AS tier_revenue
FROM tiered GROUP BY ALL ORDER BY order_month DESC, spend_tier
