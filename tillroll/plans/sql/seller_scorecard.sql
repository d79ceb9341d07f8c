WITH listings AS (
  SELECT coalesce(seller_name, 'Not Available') AS seller_name, amount_of_stars::JSON AS stars,
    try_cast(trim(translate(final_price, '₹,"', '')) AS DOUBLE) AS price
  FROM catalog_listings
),
votes AS (
  SELECT *, coalesce((stars->>'$[0]."5"')::BIGINT, 0) AS s5, coalesce((stars->>'$[1]."4"')::BIGINT, 0) AS s4,
    coalesce((stars->>'$[2]."3"')::BIGINT, 0) AS s3, coalesce((stars->>'$[3]."2"')::BIGINT, 0) AS s2,
    coalesce((stars->>'$[4]."1"')::BIGINT, 0) AS s1
  FROM listings
)
SELECT seller_name, count(*) AS listings, sum(s5)::BIGINT AS stars_5, sum(s4)::BIGINT AS stars_4, sum(s3)::BIGINT AS stars_3,
  sum(s2)::BIGINT AS stars_2, sum(s1)::BIGINT AS stars_1,
  sum(5 * s5 + 4 * s4 + 3 * s3 + 2 * s2 + s1) / nullif(sum(s5 + s4 + s3 + s2 + s1), 0) AS mean_stars,
  count(price) AS priced_listings, avg(price) AS mean_price
FROM votes GROUP BY seller_name
