WITH counted AS (
    SELECT {'total_rows': count(*), 'present': count(COLUMNS(*)),
            'zeros': count(CASE WHEN try_cast(COLUMNS(*)::VARCHAR AS DOUBLE) = 0 THEN 1 END)} AS "\0"
    FROM (SELECT * REPLACE (CASE WHEN NOT isnan(volume) THEN volume END AS volume) FROM meter_readings)
)
SELECT column_name, counts.total_rows, counts.total_rows - counts.present AS "nulls",
       if(column_name IN ('volume', 'postcode'), counts.zeros, 0) AS zeros,
       round_even(10000 * counts.present / nullif(counts.total_rows, 0), 0) / 100 AS percent_present
FROM counted UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
