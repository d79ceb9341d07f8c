WITH distinct_rows AS (SELECT DISTINCT * FROM flat_sales),
numbered AS (SELECT row_number() OVER () AS _id, COLUMNS(*)::VARCHAR FROM distinct_rows),
cells AS (SELECT * FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE (_id)) INTO NAME col VALUE val)),
names AS (SELECT column_name AS col FROM (DESCRIBE flat_sales)),
counts AS (
  SELECT a.col AS determinant, b.col AS dependent, a.val, b.val AS other, count(*) AS n
  FROM cells a JOIN cells b ON a._id = b._id AND a.col <> b.col GROUP BY ALL
),
by_value AS (SELECT determinant, dependent, val, count(*) AS kinds, sum(n) - max(n) AS against FROM counts GROUP BY ALL)
SELECT a.col AS determinant, b.col AS dependent, count(val) AS determinant_values, count(*) FILTER (kinds > 1) AS conflicting_values,
  coalesce(sum(against), 0)::BIGINT AS exceptions, count(*) FILTER (kinds > 1) = 0 AS holds
FROM names a JOIN names b ON a.col <> b.col LEFT JOIN by_value v ON v.determinant = a.col AND v.dependent = b.col
GROUP BY ALL
