WITH months AS (FROM ${flow_monthly_volume}),
shapes AS (
    SELECT station_id, count(*) AS n, min(volume) AS low, (max(volume) - low) / 20 AS width, avg(volume) AS mean,
           stddev_pop(volume) AS std, stddev_samp(volume) * pow(n, -0.2) AS bandwidth
    FROM months GROUP BY station_id HAVING width > 0
),
bins AS (
    SELECT *, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, low + (bin - 0.5) * width AS middle
    FROM (SELECT *, unnest(range(1, 21))::INT AS bin FROM shapes)
)
SELECT station_id, bin, bin_low, bin_high,
       count(*) FILTER (volume >= bin_low AND (volume < bin_high OR bin = 20)) AS "months",
       count(*) FILTER (volume >= bin_low AND (volume < bin_high OR bin = 20)) / first(n * width) AS density,
       first(exp(-pow((middle - mean) / std, 2) / 2) / (std * sqrt(2 * pi()))) AS normal_density,
       avg(exp(-pow((middle - volume) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS kernel_density
FROM bins JOIN months USING (station_id)
GROUP BY ALL
