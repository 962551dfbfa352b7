WITH points AS (
    SELECT station_id, month_end, unnest(['level', 'difference']) AS series, unnest([volume, difference]) AS x
    FROM ${demand_differencing}
),
centred AS (
    SELECT station_id, series, count(*) OVER whole AS n, x - avg(x) OVER whole AS deviation,
           row_number() OVER (whole ORDER BY month_end) AS step, var_pop(x) OVER whole AS variance
    FROM points WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY station_id, series)
    QUALIFY min(x) OVER whole < max(x) OVER whole
)
SELECT station_id, series, (later.step - earlier.step)::INT AS lag, earlier.n,
       sum(earlier.deviation * later.deviation / (earlier.n * earlier.variance)) AS acf
FROM centred earlier JOIN centred later USING (station_id, series)
WHERE later.step - earlier.step BETWEEN 0 AND 36
GROUP BY ALL
