-- with: clean_flat
result AS (
  SELECT count(*) AS total_lines, count(*) FILTER (WHERE profit > 0) AS profitable_lines,
    count(*) FILTER (WHERE profit < 0) AS loss_lines
  FROM clean
)
SELECT * FROM result
