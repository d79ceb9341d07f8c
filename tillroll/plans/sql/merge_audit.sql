WITH master_keys AS (SELECT DISTINCT customer_id FROM customer_master WHERE email IS NOT NULL),
batches AS (SELECT DISTINCT * FROM customer_updates),
first_seen AS (
  SELECT customer_id, min(b) AS f FROM (
    SELECT customer_id, 0 AS b FROM master_keys UNION ALL SELECT customer_id, batch_id FROM batches
  ) GROUP BY customer_id
),
per_batch AS (
  SELECT b.batch_id, count(*) AS batch_rows,
    count(*) FILTER (WHERE f < b.batch_id) AS updated, count(*) FILTER (WHERE f = b.batch_id) AS inserted
  FROM batches b JOIN first_seen USING (customer_id) GROUP BY b.batch_id
),
sized AS (SELECT p.*, (SELECT count(*) FROM first_seen s WHERE s.f < p.batch_id) AS before_rows FROM per_batch p)
SELECT batch_id::INTEGER AS batch_id, batch_rows, updated, inserted,
  before_rows - updated AS untouched, before_rows + inserted AS total_after
FROM sized ORDER BY batch_id
