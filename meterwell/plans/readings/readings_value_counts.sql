WITH cells AS (
    SELECT unnest(['postcode', 'region', 'city', 'object_type', 'start_year']) AS attribute,
           unnest([postcode::VARCHAR, region, city, object_type, year(start_date)::VARCHAR]) AS value
    FROM ${rated_readings}
)
SELECT attribute, row_number() OVER (PARTITION BY attribute ORDER BY count(*) DESC, value NULLS LAST) AS position,
       value, count(*) AS readings
FROM cells
WHERE value IS NOT NULL OR attribute = 'postcode'
GROUP BY attribute, value
