-- Every reading with its daily rate (0 where it has none) and its postcode's region and segment.
SELECT r.*, p.region, p.segment,
       CASE WHEN isfinite(volume) AND end_date <> start_date THEN volume / (end_date - start_date) ELSE 0 END AS rate
FROM meter_readings r LEFT JOIN postcode_regions p USING (postcode)
