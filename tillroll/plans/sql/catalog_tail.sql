SELECT * FROM (FROM catalog_listings ORDER BY product_id DESC LIMIT 5) ORDER BY product_id
