-- with: clean_shop
result AS (SELECT category, round(sum(net), 2)::DOUBLE AS total_revenue FROM facts GROUP BY category)
SELECT * FROM result ORDER BY total_revenue DESC
