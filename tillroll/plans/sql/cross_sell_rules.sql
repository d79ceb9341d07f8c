-- with: clean_shop
items AS (SELECT DISTINCT f.order_id, p.subcategory AS item FROM facts f JOIN kept_products p USING (product_id) WHERE f.quantity > 0),
baskets AS (SELECT order_id, list(item ORDER BY item) AS items, count(*) AS n FROM items GROUP BY order_id),
-- Every subset of every basket, as the places whose bits are set.
subsets AS (
  SELECT list_sort(list_filter(items, lambda x, k: (mask >> (k - 1)) & 1 = 1)) AS s
  FROM baskets, unnest(range(1, (1 << n)::BIGINT)) AS u(mask)
),
frequent AS (SELECT s, count(*) AS f FROM subsets GROUP BY s HAVING 500 * count(*) >= (SELECT count(*) FROM baskets)),
rules AS (SELECT list_filter(s, lambda x: x <> c) AS antecedent, c AS consequent, f AS baskets FROM frequent, unnest(s) AS u(c) WHERE len(s) > 1),
result AS (
  SELECT r.antecedent, r.consequent, r.baskets, r.baskets / (SELECT count(*) FROM baskets) AS support, r.baskets / a.f AS confidence,
    r.baskets / a.f / (c.f / (SELECT count(*) FROM baskets)) AS lift
  FROM rules r JOIN frequent a ON a.s = r.antecedent JOIN frequent c ON c.s = [r.consequent]
)
SELECT * FROM result
