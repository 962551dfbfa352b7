WITH months AS (
    SELECT station_id, month_end,
           (row_number() OVER (PARTITION BY station_id ORDER BY month_end) - 1)::INT AS step, volume
    FROM ${flow_monthly_volume}
),
lines AS (
    SELECT station_id, CASE WHEN count(*) > 1 THEN regr_slope(volume, step) END AS slope,
           avg(volume) - slope * avg(step) AS intercept,
           max(month_end) AS last_month, max(step) AS last_step, arg_max(volume, step) AS last_volume
    FROM months GROUP BY station_id
)
SELECT months.*, slope, intercept, intercept + slope * step AS trend FROM months JOIN lines USING (station_id)
UNION ALL
SELECT station_id, last_day(last_month + to_months(ahead)), last_step + ahead, NULL, slope, intercept,
       last_volume + ahead * slope
FROM (SELECT *, unnest(range(1, 13))::INT AS ahead FROM lines)
