SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * volume, reading_id)::INT AS position,
       reading_id, object_id, start_date, end_date, volume
FROM meter_readings, (VALUES ('highest', -1), ('lowest', 1)) sides(side, sign)
WHERE isfinite(volume)
QUALIFY position <= 100
