WITH polygons AS (
    SELECT feature_id, region_name, generate_subscripts(outline, 1) AS polygon_no, unnest(outline) AS polygon
    FROM ${boundary_outlines} JOIN ${region_catalog} USING (feature_id)
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring FROM polygons
), edges AS (
    SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings
), enclosing AS (
    SELECT listing_id, feature_id, region_name, polygon_no, ring_no
    FROM rental_listings JOIN edges ON least(a[2], b[2]) <= latitude AND latitude < greatest(a[2], b[2])
    WHERE isfinite(longitude) AND longitude < a[1] + (b[1] - a[1]) * (latitude - a[2]) / (b[2] - a[2])
    GROUP BY ALL HAVING count(*) % 2 = 1
), covering AS (
    SELECT listing_id, feature_id, region_name, polygon_no FROM enclosing GROUP BY ALL HAVING max(ring_no) = 1
), on_map AS (
    SELECT listing_id, count(DISTINCT feature_id) AS features, min(feature_id) AS feature_id,
           arg_min_null(region_name, feature_id) AS map_region
    FROM covering GROUP BY ALL
), reviewed AS (
    SELECT listing_id, count(*) AS reviews FROM rental_reviews WHERE review_date >= DATE '2010-01-01' GROUP BY ALL
)
SELECT listing_id, coalesce(features, 0) AS features, feature_id, map_region, region AS named_region,
       CASE WHEN map_region = region THEN 'agree' WHEN map_region <> region THEN 'differ'
            WHEN map_region IS NOT NULL THEN 'map_only' WHEN region IS NOT NULL THEN 'name_only'
            ELSE 'neither' END AS status,
       coalesce(reviews, 0) AS reviews
FROM ${placed_listings} LEFT JOIN on_map USING (listing_id) LEFT JOIN reviewed USING (listing_id)
