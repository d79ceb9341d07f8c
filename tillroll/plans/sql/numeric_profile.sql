WITH long AS (
  SELECT 'catalog_listings' AS table_name, column_name, value FROM (
    UNPIVOT (SELECT product_id::DOUBLE AS product_id, rating::DOUBLE AS rating, ratings_count::DOUBLE AS ratings_count,
                    initial_price::DOUBLE AS initial_price, discount::DOUBLE AS discount FROM catalog_listings)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  UNION ALL
  SELECT 'flat_sales', column_name, value FROM (
    UNPIVOT (SELECT row_id::DOUBLE AS row_id, sales::DOUBLE AS sales, quantity::DOUBLE AS quantity,
                    discount::DOUBLE AS discount, profit::DOUBLE AS profit FROM flat_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
),
present AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value))
SELECT table_name, column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM present GROUP BY ALL
