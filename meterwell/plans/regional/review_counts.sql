SELECT review_date, region, count(*) AS reviews
FROM rental_reviews JOIN ${placed_listings} USING (listing_id)
WHERE review_date >= DATE '2010-01-01' AND region IS NOT NULL AND has_position
GROUP BY ALL
