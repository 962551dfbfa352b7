WITH judged AS (
    SELECT station_id, month(day)::INT AS month, volume AS x,
           quantile_cont(volume, 0.25) OVER box AS q1, quantile_cont(volume, 0.75) OVER box AS q3,
           x < q1 - 1.5 * (q3 - q1) - 1e-6 OR x > q3 + 1.5 * (q3 - q1) + 1e-6 AS outlier
    FROM ${flow_daily_volume} WINDOW box AS (PARTITION BY station_id, month(day))
)
SELECT station_id, month, count(*) AS n, avg(x) AS mean, q1, quantile_cont(x, 0.5) AS median, q3,
       min(x) FILTER (NOT outlier) AS whisker_low, max(x) FILTER (NOT outlier) AS whisker_high,
       count(*) FILTER (outlier) AS outliers
FROM judged
GROUP BY ALL
