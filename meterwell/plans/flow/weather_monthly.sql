WITH days AS (
    SELECT last_day(try_cast(regexp_extract(weather_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS month_end,
           try_cast(replace(regexp_extract(COLUMNS(* EXCLUDE (weather_date)), '^ *(-?\d+(,\d+)?) *$', 1),
                            ',', '.') AS DOUBLE)
    FROM weather_days
),
calendar AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(month_end)), max(month_end),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM days
)
SELECT month_end, count(days.month_end) AS day_rows, coalesce(sum(sun_hours), 0) AS sun_hours,
       coalesce(sum(temperature), 0) AS temperature, coalesce(sum(rain_hours), 0) AS rain_hours
FROM calendar LEFT JOIN days USING (month_end)
GROUP BY month_end
