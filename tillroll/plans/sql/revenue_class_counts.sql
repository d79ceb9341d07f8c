-- with: clean_flat
classed AS (
  SELECT CASE WHEN sales < 100 THEN 'Low' WHEN sales < 500 THEN 'Medium' ELSE 'High' END AS Revenue_Class FROM clean
)
SELECT Revenue_Class, count(*) AS count FROM classed GROUP BY Revenue_Class ORDER BY count DESC
