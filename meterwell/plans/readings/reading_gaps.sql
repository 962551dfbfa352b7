WITH periods AS (
    SELECT *, max(end_date) OVER (PARTITION BY object_id ORDER BY start_date, end_date, reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM meter_readings WHERE object_id IS NOT NULL AND end_date > start_date
)
SELECT object_id, gap_start, start_date AS gap_end, (start_date - gap_start)::INT AS days, reading_id AS next_reading_id,
       CASE WHEN isfinite(volume) THEN days * volume / (end_date - start_date) END AS missed_volume
FROM periods WHERE gap_start < start_date
