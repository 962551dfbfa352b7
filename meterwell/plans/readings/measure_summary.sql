WITH measures(measure, value) AS (
    SELECT 'volume', volume FROM meter_readings
    UNION ALL SELECT 'period_days', end_date - start_date FROM meter_readings
    UNION ALL SELECT 'avg_day', volume / nullif(end_date - start_date, 0) FROM meter_readings
    UNION ALL SELECT 'rooms', rooms FROM hotels
    UNION ALL SELECT 'beds', beds FROM hotels
    UNION ALL SELECT unnest(['volume', 'period_days', 'avg_day', 'rooms', 'beds']), NULL
)
SELECT measure, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (SELECT measure, CASE WHEN isfinite(value) THEN value END AS x FROM measures)
GROUP BY measure
