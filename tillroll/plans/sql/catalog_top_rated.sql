SELECT product_id, title, rating, ratings_count, final_price FROM catalog_listings WHERE rating > 4
