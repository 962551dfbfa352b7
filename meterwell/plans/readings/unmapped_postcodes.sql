SELECT postcode, if(postcode IN (SELECT postcode FROM postcode_regions), 'no_region', 'absent') AS reason,
       count(*) AS readings, count(DISTINCT object_id) AS objects,
       coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume
FROM ${rated_readings}
WHERE postcode IS NOT NULL AND region IS NULL
GROUP BY postcode
