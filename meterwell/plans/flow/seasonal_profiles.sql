WITH days AS (FROM ${flow_daily_volume}),
cells(station_id, profile, row_key, column_key, value) AS (
    SELECT station_id, 'month', month(day)::INT, year(day)::INT, sum(volume) FROM days GROUP BY ALL
    UNION ALL SELECT station_id, 'week', week(day)::INT, year(day)::INT, sum(volume) FROM days GROUP BY ALL
    UNION ALL SELECT station_id, 'day', dayofyear(day)::INT, year(day)::INT, sum(volume) FROM days GROUP BY ALL
    UNION ALL SELECT station_id, 'weekday', (isodow(day) - 1)::INT, week(day)::INT, avg(volume) FROM days GROUP BY ALL
)
SELECT *, avg(value) OVER (PARTITION BY station_id, profile, row_key) AS row_mean FROM cells
