-- Dated household and business readings with a postcode and a volume that is not 0.
SELECT *, least(start_date, end_date) AS first_day, greatest(start_date, end_date) AS last_day
FROM ${rated_readings}
WHERE object_type IN ('HHO', 'HHB', 'GZB', 'KZB', 'KZO') AND volume IS DISTINCT FROM 0
  AND start_date IS NOT NULL AND end_date IS NOT NULL AND postcode IS NOT NULL
