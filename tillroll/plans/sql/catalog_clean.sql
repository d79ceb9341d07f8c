WITH priced AS (
  SELECT *, regexp_replace(translate(final_price, '₹,"', ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g') AS price_text
  FROM catalog_listings
),
cleaned AS (
  SELECT product_id, coalesce(title, 'Not Available') AS title,
    coalesce(product_description, 'Not Available') AS product_description, rating, ratings_count, initial_price, discount,
    CASE WHEN regexp_full_match(price_text, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN price_text::DOUBLE END AS final_price,
    coalesce(currency, 'Not Available') AS currency, coalesce(images, 'Not Available') AS images,
    coalesce(delivery_options, 'Not Available') AS delivery_options, coalesce(product_details, 'Not Available') AS product_details,
    coalesce(breadcrumbs, 'Not Available') AS breadcrumbs, coalesce(product_specifications, 'Not Available') AS product_specifications,
    coalesce(amount_of_stars, 'Not Available') AS amount_of_stars, coalesce(what_customers_said, 'Not Available') AS what_customers_said,
    coalesce(seller_name, 'Not Available') AS seller_name, coalesce(sizes, 'Not Available') AS sizes,
    coalesce(videos, 'Not Available') AS videos, coalesce(seller_information, 'Not Available') AS seller_information,
    coalesce(variations, 'Not Available') AS variations, coalesce(best_offer, 'Not Available') AS best_offer,
    coalesce(more_offers, 'Not Available') AS more_offers, coalesce(category, 'Not Available') AS category,
    (((product_id % 5) + 5) % 5 + 1)::INTEGER AS quantity
  FROM priced
)
SELECT *, final_price * quantity AS total_amount FROM cleaned
