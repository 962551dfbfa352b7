WITH ranges AS (SELECT region, unnest(postcode_ranges) AS entry FROM service_regions),
claimed AS (SELECT region, unnest(range(entry.start, entry.start + entry.length)) AS postcode FROM ranges)
SELECT postcode, region, count(*) AS claims, count(*) OVER (PARTITION BY postcode) = 1 AS accepted
FROM claimed
GROUP BY postcode, region
