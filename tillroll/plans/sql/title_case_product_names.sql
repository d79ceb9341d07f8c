SELECT product_id, product_name,
  array_to_string(list_transform(
    regexp_extract_all(regexp_replace(product_name, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '(\p{L}+|\P{L}+)'),
    lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS clean_name
FROM shop_products
