SELECT station_id, utc_time::DATE AS day, count(*) AS samples, sum(demand_m3) / 60 AS volume,
       max(utc_time) AS last_sample
FROM ${timed_samples}
WHERE utc_time IS NOT NULL AND demand_m3 IS NOT NULL
GROUP BY ALL
