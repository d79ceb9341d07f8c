SELECT 'shop_customers' AS table_name, 1 AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("customer_id") AS non_null, count(*) - count("customer_id") AS nulls FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 2 AS position, 'customer_name' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("customer_name") AS non_null, count(*) - count("customer_name") AS nulls FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 3 AS position, 'email' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("email") AS non_null, count(*) - count("email") AS nulls FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 4 AS position, 'registration_date' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("registration_date") AS non_null, count(*) - count("registration_date") AS nulls FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 5 AS position, 'customer_type' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("customer_type") AS non_null, count(*) - count("customer_type") AS nulls FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 1 AS position, 'product_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("product_id") AS non_null, count(*) - count("product_id") AS nulls FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 2 AS position, 'product_name' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("product_name") AS non_null, count(*) - count("product_name") AS nulls FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 3 AS position, 'category' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("category") AS non_null, count(*) - count("category") AS nulls FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 4 AS position, 'subcategory' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("subcategory") AS non_null, count(*) - count("subcategory") AS nulls FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 5 AS position, 'cost_price' AS column_name, 'double' AS data_type, count(*) AS row_count, 5 AS column_count, count("cost_price") AS non_null, count(*) - count("cost_price") AS nulls FROM shop_products
UNION ALL
SELECT 'shop_orders' AS table_name, 1 AS position, 'order_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("order_id") AS non_null, count(*) - count("order_id") AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 2 AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("customer_id") AS non_null, count(*) - count("customer_id") AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 3 AS position, 'order_date' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("order_date") AS non_null, count(*) - count("order_date") AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 4 AS position, 'status' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("status") AS non_null, count(*) - count("status") AS nulls FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 5 AS position, 'region_code' AS column_name, 'string' AS data_type, count(*) AS row_count, 5 AS column_count, count("region_code") AS non_null, count(*) - count("region_code") AS nulls FROM shop_orders
UNION ALL
SELECT 'order_lines' AS table_name, 1 AS position, 'item_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("item_id") AS non_null, count(*) - count("item_id") AS nulls FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 2 AS position, 'order_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("order_id") AS non_null, count(*) - count("order_id") AS nulls FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 3 AS position, 'product_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("product_id") AS non_null, count(*) - count("product_id") AS nulls FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 4 AS position, 'quantity' AS column_name, 'int' AS data_type, count(*) AS row_count, 6 AS column_count, count("quantity") AS non_null, count(*) - count("quantity") AS nulls FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 5 AS position, 'unit_price' AS column_name, 'double' AS data_type, count(*) AS row_count, 6 AS column_count, count("unit_price") AS non_null, count(*) - count("unit_price") AS nulls FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 6 AS position, 'discount_percent' AS column_name, 'double' AS data_type, count(*) AS row_count, 6 AS column_count, count("discount_percent") AS non_null, count(*) - count("discount_percent") AS nulls FROM order_lines
UNION ALL
SELECT 'flat_sales' AS table_name, 1 AS position, 'row_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 21 AS column_count, count("row_id") AS non_null, count(*) - count("row_id") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 2 AS position, 'order_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("order_id") AS non_null, count(*) - count("order_id") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 3 AS position, 'order_date' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("order_date") AS non_null, count(*) - count("order_date") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 4 AS position, 'ship_date' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("ship_date") AS non_null, count(*) - count("ship_date") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 5 AS position, 'ship_mode' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("ship_mode") AS non_null, count(*) - count("ship_mode") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 6 AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("customer_id") AS non_null, count(*) - count("customer_id") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 7 AS position, 'customer_name' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("customer_name") AS non_null, count(*) - count("customer_name") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 8 AS position, 'segment' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("segment") AS non_null, count(*) - count("segment") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 9 AS position, 'country' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("country") AS non_null, count(*) - count("country") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 10 AS position, 'city' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("city") AS non_null, count(*) - count("city") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 11 AS position, 'state' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("state") AS non_null, count(*) - count("state") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 12 AS position, 'postal_code' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("postal_code") AS non_null, count(*) - count("postal_code") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 13 AS position, 'region' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("region") AS non_null, count(*) - count("region") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 14 AS position, 'product_id' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("product_id") AS non_null, count(*) - count("product_id") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 15 AS position, 'category' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("category") AS non_null, count(*) - count("category") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 16 AS position, 'sub_category' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("sub_category") AS non_null, count(*) - count("sub_category") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 17 AS position, 'product_name' AS column_name, 'string' AS data_type, count(*) AS row_count, 21 AS column_count, count("product_name") AS non_null, count(*) - count("product_name") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 18 AS position, 'sales' AS column_name, 'double' AS data_type, count(*) AS row_count, 21 AS column_count, count("sales") AS non_null, count(*) - count("sales") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 19 AS position, 'quantity' AS column_name, 'int' AS data_type, count(*) AS row_count, 21 AS column_count, count("quantity") AS non_null, count(*) - count("quantity") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 20 AS position, 'discount' AS column_name, 'double' AS data_type, count(*) AS row_count, 21 AS column_count, count("discount") AS non_null, count(*) - count("discount") AS nulls FROM flat_sales
UNION ALL
SELECT 'flat_sales' AS table_name, 21 AS position, 'profit' AS column_name, 'double' AS data_type, count(*) AS row_count, 21 AS column_count, count("profit") AS non_null, count(*) - count("profit") AS nulls FROM flat_sales
UNION ALL
SELECT 'customer_master' AS table_name, 1 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 6 AS column_count, count("customer_id") AS non_null, count(*) - count("customer_id") AS nulls FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 2 AS position, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("name") AS non_null, count(*) - count("name") AS nulls FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 3 AS position, 'email' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("email") AS non_null, count(*) - count("email") AS nulls FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 4 AS position, 'city' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("city") AS non_null, count(*) - count("city") AS nulls FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 5 AS position, 'status' AS column_name, 'string' AS data_type, count(*) AS row_count, 6 AS column_count, count("status") AS non_null, count(*) - count("status") AS nulls FROM customer_master
UNION ALL
SELECT 'customer_master' AS table_name, 6 AS position, 'updated_at' AS column_name, 'date' AS data_type, count(*) AS row_count, 6 AS column_count, count("updated_at") AS non_null, count(*) - count("updated_at") AS nulls FROM customer_master
UNION ALL
SELECT 'customer_updates' AS table_name, 1 AS position, 'customer_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 7 AS column_count, count("customer_id") AS non_null, count(*) - count("customer_id") AS nulls FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 2 AS position, 'name' AS column_name, 'string' AS data_type, count(*) AS row_count, 7 AS column_count, count("name") AS non_null, count(*) - count("name") AS nulls FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 3 AS position, 'email' AS column_name, 'string' AS data_type, count(*) AS row_count, 7 AS column_count, count("email") AS non_null, count(*) - count("email") AS nulls FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 4 AS position, 'city' AS column_name, 'string' AS data_type, count(*) AS row_count, 7 AS column_count, count("city") AS non_null, count(*) - count("city") AS nulls FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 5 AS position, 'status' AS column_name, 'string' AS data_type, count(*) AS row_count, 7 AS column_count, count("status") AS non_null, count(*) - count("status") AS nulls FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 6 AS position, 'updated_at' AS column_name, 'date' AS data_type, count(*) AS row_count, 7 AS column_count, count("updated_at") AS non_null, count(*) - count("updated_at") AS nulls FROM customer_updates
UNION ALL
SELECT 'customer_updates' AS table_name, 7 AS position, 'batch_id' AS column_name, 'int' AS data_type, count(*) AS row_count, 7 AS column_count, count("batch_id") AS non_null, count(*) - count("batch_id") AS nulls FROM customer_updates
UNION ALL
SELECT 'catalog_listings' AS table_name, 1 AS position, 'product_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 24 AS column_count, count("product_id") AS non_null, count(*) - count("product_id") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 2 AS position, 'title' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("title") AS non_null, count(*) - count("title") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 3 AS position, 'product_description' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("product_description") AS non_null, count(*) - count("product_description") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 4 AS position, 'rating' AS column_name, 'double' AS data_type, count(*) AS row_count, 24 AS column_count, count("rating") AS non_null, count(*) - count("rating") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 5 AS position, 'ratings_count' AS column_name, 'bigint' AS data_type, count(*) AS row_count, 24 AS column_count, count("ratings_count") AS non_null, count(*) - count("ratings_count") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 6 AS position, 'initial_price' AS column_name, 'double' AS data_type, count(*) AS row_count, 24 AS column_count, count("initial_price") AS non_null, count(*) - count("initial_price") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 7 AS position, 'discount' AS column_name, 'double' AS data_type, count(*) AS row_count, 24 AS column_count, count("discount") AS non_null, count(*) - count("discount") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 8 AS position, 'final_price' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("final_price") AS non_null, count(*) - count("final_price") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 9 AS position, 'currency' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("currency") AS non_null, count(*) - count("currency") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 10 AS position, 'images' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("images") AS non_null, count(*) - count("images") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 11 AS position, 'delivery_options' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("delivery_options") AS non_null, count(*) - count("delivery_options") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 12 AS position, 'product_details' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("product_details") AS non_null, count(*) - count("product_details") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 13 AS position, 'breadcrumbs' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("breadcrumbs") AS non_null, count(*) - count("breadcrumbs") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 14 AS position, 'product_specifications' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("product_specifications") AS non_null, count(*) - count("product_specifications") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 15 AS position, 'amount_of_stars' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("amount_of_stars") AS non_null, count(*) - count("amount_of_stars") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 16 AS position, 'what_customers_said' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("what_customers_said") AS non_null, count(*) - count("what_customers_said") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 17 AS position, 'seller_name' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("seller_name") AS non_null, count(*) - count("seller_name") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 18 AS position, 'sizes' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("sizes") AS non_null, count(*) - count("sizes") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 19 AS position, 'videos' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("videos") AS non_null, count(*) - count("videos") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 20 AS position, 'seller_information' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("seller_information") AS non_null, count(*) - count("seller_information") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 21 AS position, 'variations' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("variations") AS non_null, count(*) - count("variations") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 22 AS position, 'best_offer' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("best_offer") AS non_null, count(*) - count("best_offer") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 23 AS position, 'more_offers' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("more_offers") AS non_null, count(*) - count("more_offers") AS nulls FROM catalog_listings
UNION ALL
SELECT 'catalog_listings' AS table_name, 24 AS position, 'category' AS column_name, 'string' AS data_type, count(*) AS row_count, 24 AS column_count, count("category") AS non_null, count(*) - count("category") AS nulls FROM catalog_listings
