WITH quartiles AS (
    SELECT station_id, dayofyear(day) AS season, quantile_cont(volume, 0.25) AS q1, quantile_cont(volume, 0.75) AS q3
    FROM ${flow_daily_volume} WHERE year(day) <= 2018 GROUP BY ALL
),
fences AS (
    SELECT *, avg(q1 - 1.5 * (q3 - q1)) OVER recent AS fence_low, avg(q3 + 1.5 * (q3 - q1)) OVER recent AS fence_high
    FROM quartiles WINDOW recent AS (PARTITION BY station_id ORDER BY season RANGE 2 PRECEDING)
)
SELECT station_id, day, volume, fence_low, fence_high,
       CASE WHEN volume < fence_low - 1e-6 THEN 'low' WHEN volume > fence_high + 1e-6 THEN 'high' END AS direction
FROM (SELECT *, dayofyear(day) AS season FROM ${station_days} WHERE year(day) >= 2019)
JOIN fences USING (station_id, season)
WHERE direction IS NOT NULL
