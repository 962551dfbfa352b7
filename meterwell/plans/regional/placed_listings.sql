-- Every listing with its neighbourhood's region, and whether it has both coordinates.
SELECT listing_id, neighbourhood,
       (SELECT min(region) FROM service_regions WHERE list_contains(neighbourhoods, neighbourhood)) AS region,
       coalesce(NOT isnan(latitude) AND NOT isnan(longitude), false) AS has_position
FROM rental_listings
