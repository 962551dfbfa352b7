WITH trends AS (
    SELECT station_id, month_end, volume,
           CASE WHEN count(*) OVER (months ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13
                THEN (avg(volume) OVER (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                      + avg(volume) OVER (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 2 END AS trend
    FROM ${flow_monthly_volume}
    WINDOW months AS (PARTITION BY station_id ORDER BY month_end)
    QUALIFY count(*) OVER (PARTITION BY station_id) >= 24
),
seasons AS (
    SELECT station_id, month(month_end) AS month,
           avg(volume - trend) - avg(avg(volume - trend)) OVER (PARTITION BY station_id) AS seasonal
    FROM trends GROUP BY station_id, month
)
SELECT trends.*, seasonal, volume - trend - seasonal AS residual
FROM trends JOIN seasons ON trends.station_id = seasons.station_id AND month(month_end) = month
