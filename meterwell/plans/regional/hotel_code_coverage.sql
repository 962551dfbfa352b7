WITH mentions AS (
    SELECT region_code, true AS by_region FROM service_regions WHERE region_code IS NOT NULL
    UNION ALL BY NAME
    SELECT region_code, false AS by_region, hotel_id, rooms, beds FROM hotels
)
SELECT region_code,
       CASE WHEN bool_and(by_region) THEN 'no_hotel' WHEN bool_or(by_region) THEN 'matched'
            ELSE 'no_region' END AS status,
       count(*) FILTER (by_region) AS regions, count(hotel_id) AS hotels,
       coalesce(sum(rooms), 0)::BIGINT AS rooms, coalesce(sum(beds), 0)::BIGINT AS beds
FROM mentions
GROUP BY region_code
