WITH totals AS (
    SELECT station_id, utc_time::DATE AS day, count(demand_m3) AS samples, sum(demand_m3) / 60 AS volume
    FROM ${timed_samples}
    WHERE utc_time BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2020-12-31'
    GROUP BY ALL
),
calendar AS (
    SELECT station_id, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM totals GROUP BY station_id
)
SELECT station_id, day, coalesce(samples, 0) AS samples, coalesce(volume, 0) AS volume
FROM calendar LEFT JOIN totals USING (station_id, day)
