-- with: clean_flat
result AS (SELECT * EXCLUDE (ship_days) FROM clean)
SELECT * FROM result
