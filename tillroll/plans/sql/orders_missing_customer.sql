SELECT * FROM shop_orders
WHERE customer_id IS NULL OR regexp_full_match(customer_id, '[\t\n\x0B\f\r\x{85}\p{Z}]*')
