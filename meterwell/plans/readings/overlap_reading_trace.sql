SELECT reading_id, object_id, start_date, end_date, CASE WHEN isfinite(volume) THEN volume END AS volume,
       CASE WHEN count(*) OVER earlier = 0 THEN 0
            ELSE greatest(0, least(end_date, max(end_date) OVER earlier) - start_date) END::INT AS overlap_days
FROM meter_readings
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND object_id IN (SELECT object_id FROM ${overlap_audit})
WINDOW earlier AS (PARTITION BY object_id ORDER BY start_date, end_date, reading_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
