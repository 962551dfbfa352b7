SELECT * EXCLUDE (exported_on) REPLACE (CASE WHEN isfinite(volume) THEN volume END AS volume),
       (end_date - start_date)::INT AS period_days,
       CASE WHEN isfinite(volume) THEN volume / nullif(period_days, 0) END AS avg_day,
       CASE WHEN period_days IS NULL THEN 'no_date'
            WHEN coalesce(object_type, '') NOT IN ('HHO', 'HHB', 'GZB', 'KZB', 'KZO') THEN 'out_of_scope'
            WHEN volume = 0 THEN 'zero_volume'
            ELSE 'ok' END AS status
FROM meter_readings
