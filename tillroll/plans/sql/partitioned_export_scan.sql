-- with: enriched_sales
result AS (SELECT row_id, order_id, order_date, sales, profit FROM profitable WHERE category = 'Technology' AND sales > 500)
SELECT * FROM result
