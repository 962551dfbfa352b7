SELECT region, count(hotel_id) AS hotels, coalesce(sum(rooms), 0)::BIGINT AS rooms,
       coalesce(sum(beds), 0)::BIGINT AS beds
FROM service_regions LEFT JOIN hotels USING (region_code)
GROUP BY region
