WITH judged AS (
    SELECT *, coalesce(postcode <> 0 AND count(DISTINCT object_id) OVER (PARTITION BY postcode) < 60, false) AS masked
    FROM meter_readings
)
SELECT * REPLACE (if(masked, 0, postcode) AS postcode) FROM judged
