-- with: clean_shop
priced AS (
    SELECT strftime(f.order_ts, '%Y-%m') AS order_month, f.region_code, f.category, f.customer_type, f.status,
           f.order_id, f.customer_id, f.quantity, f.net, f.net - f.quantity * p.cost_price::DECIMAL(16, 4) AS profit
    FROM facts f JOIN kept_products p USING (product_id)
)
SELECT order_month, region_code, category, customer_type, status,
       count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(quantity)::BIGINT AS units, round(sum(net), 2)::DOUBLE AS revenue, round(sum(profit), 2)::DOUBLE AS gross_profit
FROM priced
GROUP BY CUBE (order_month, region_code, category, customer_type, status)
