SELECT reading_id, object_id, row_number() OVER history AS sequence_no,
       lead(reading_id) OVER history IS NOT NULL AS superseded,
       last_value(postcode IGNORE NULLS) OVER history AS postcode,
       last_value(city IGNORE NULLS) OVER history AS city,
       last_value(object_type IGNORE NULLS) OVER history AS object_type
FROM meter_readings
WHERE object_id IS NOT NULL
WINDOW history AS (PARTITION BY object_id ORDER BY end_date NULLS FIRST, reading_id)
