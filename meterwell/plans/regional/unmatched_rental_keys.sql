WITH reviewed AS (
    SELECT listing_id, count(*) AS reviews FROM rental_reviews
    WHERE review_date >= DATE '2010-01-01' AND listing_id IS NOT NULL
    GROUP BY ALL
)
SELECT listing_id,
       CASE WHEN has_position IS NULL THEN 'no_listing' WHEN region IS NULL THEN 'no_region'
            WHEN NOT has_position THEN 'no_position' END AS reason,
       neighbourhood, coalesce(reviews, 0) AS reviews
FROM ${placed_listings} FULL JOIN reviewed USING (listing_id)
WHERE reason IS NOT NULL
