WITH changes AS (
    SELECT station_id, month_end, volume,
           volume - lag(volume) OVER (PARTITION BY station_id ORDER BY month_end) AS difference
    FROM ${flow_monthly_volume}
)
SELECT *, difference - lag(difference, 12) OVER (PARTITION BY station_id ORDER BY month_end) AS seasonal_difference,
       volume AS restored
FROM changes
