-- with: clean_shop
members AS (
  SELECT customer_id, strftime(try_strptime(registration_date, '%Y-%m-%d'), '%Y-%m') AS cohort_month,
    year(try_strptime(registration_date, '%Y-%m-%d')) * 12 + month(try_strptime(registration_date, '%Y-%m-%d')) AS anchor
  FROM kept_customers
),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1),
active AS (
  SELECT DISTINCT m.cohort_month, m.customer_id, year(o.order_ts) * 12 + month(o.order_ts) - m.anchor AS k
  FROM members m JOIN clean_orders o ON o.customer_id = m.customer_id
),
counts AS (
  SELECT cohort_month, count(*) FILTER (WHERE k = 0) AS a0, count(*) FILTER (WHERE k = 1) AS a1,
    count(*) FILTER (WHERE k = 2) AS a2, count(*) FILTER (WHERE k = 3) AS a3
  FROM active GROUP BY 1
),
joined AS (
  SELECT s.cohort_month, s.cohort_size, coalesce(a0, 0) AS a0, coalesce(a1, 0) AS a1, coalesce(a2, 0) AS a2, coalesce(a3, 0) AS a3
  FROM sizes s LEFT JOIN counts c ON s.cohort_month IS NOT DISTINCT FROM c.cohort_month
)
SELECT cohort_month, cohort_size,
  a0 AS m0_active, regexp_replace(printf('%.2f', ((a0::HUGEINT * 20000 + cohort_size) // (2 * cohort_size)) / 100.0), '(\.\d)0$', '\1') || '%' AS m0_retention,
  a1 AS m1_active, regexp_replace(printf('%.2f', ((a1::HUGEINT * 20000 + cohort_size) // (2 * cohort_size)) / 100.0), '(\.\d)0$', '\1') || '%' AS m1_retention,
  a2 AS m2_active, regexp_replace(printf('%.2f', ((a2::HUGEINT * 20000 + cohort_size) // (2 * cohort_size)) / 100.0), '(\.\d)0$', '\1') || '%' AS m2_retention,
  a3 AS m3_active, regexp_replace(printf('%.2f', ((a3::HUGEINT * 20000 + cohort_size) // (2 * cohort_size)) / 100.0), '(\.\d)0$', '\1') || '%' AS m3_retention
FROM joined ORDER BY cohort_month
