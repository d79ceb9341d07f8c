-- with: clean_shop
per AS (
  SELECT customer_id, date_diff('day', max(order_ts)::DATE, DATE '2026-06-30') AS recency_days,
    count(DISTINCT order_id) AS frequency, round(sum(net), 2) AS monetary
  FROM facts WHERE order_ts <= TIMESTAMP '2026-06-30 23:59:59' GROUP BY 1
),
scored AS (
  SELECT *, ntile(4) OVER (ORDER BY recency_days DESC, customer_id) AS r_score,
    ntile(4) OVER (ORDER BY frequency, customer_id) AS f_score,
    ntile(4) OVER (ORDER BY monetary, customer_id) AS m_score
  FROM per
)
SELECT customer_id, recency_days::INTEGER AS recency_days, frequency, monetary::DOUBLE AS monetary,
  r_score::INTEGER AS r_score, f_score::INTEGER AS f_score, m_score::INTEGER AS m_score,
  CASE WHEN f_score >= 3 AND r_score >= 3 THEN 'Core Loyal' WHEN f_score >= 3 THEN 'At Risk Loyal'
       WHEN r_score >= 3 THEN 'Recent' ELSE 'Lapsed' END AS segment
FROM scored
