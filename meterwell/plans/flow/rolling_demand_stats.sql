SELECT station_id, month_end, volume, avg(volume) OVER recent AS rolling_mean,
       stddev_samp(volume) OVER recent AS rolling_std
FROM ${flow_monthly_volume}
WINDOW recent AS (PARTITION BY station_id ORDER BY month_end ROWS 11 PRECEDING)
