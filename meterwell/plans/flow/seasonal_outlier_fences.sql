WITH days AS (SELECT station_id, day, volume, dayofyear(day) AS season FROM ${flow_daily_volume}),
quartiles AS (
    SELECT station_id, season, quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3
    FROM days GROUP BY ALL
),
fences AS (
    SELECT *, avg(q1 - 1.5 * (q3 - q1)) OVER recent AS fence_low, avg(q3 + 1.5 * (q3 - q1)) OVER recent AS fence_high
    FROM quartiles WINDOW recent AS (PARTITION BY station_id ORDER BY season RANGE 2 PRECEDING)
)
SELECT station_id, day, volume, q1, q3, fence_low, fence_high,
       volume < fence_low - 1e-6 OR volume > fence_high + 1e-6 AS is_outlier
FROM days JOIN fences USING (station_id, season)
