WITH volumes AS (SELECT unnest([since_month, 0]) AS since_month, yearly_volume AS x FROM ${snapshot_cleaning}),
judged AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3,
           x < q1 - 1.5 * (q3 - q1) - 1e-6 OR x > q3 + 1.5 * (q3 - q1) + 1e-6 AS outlier
    FROM volumes WINDOW box AS (PARTITION BY since_month)
)
SELECT since_month, count(*) AS n, avg(x) AS mean, q1, quantile_cont(x, 0.5) AS median, q3,
       min(x) FILTER (NOT outlier) AS whisker_low, max(x) FILTER (NOT outlier) AS whisker_high,
       count(*) FILTER (outlier) AS outliers
FROM judged
GROUP BY ALL
