SELECT customer_id, customer_name, email FROM shop_customers
WHERE email IS NULL OR NOT regexp_full_match(email, '[\p{L}\p{N}_.\-]+@[\p{L}\p{N}_.\-]+\.[\p{L}\p{N}_]+')
