-- with: clean_shop
result AS (SELECT * EXCLUDE (net), net::DOUBLE AS net FROM facts)
SELECT * FROM result
