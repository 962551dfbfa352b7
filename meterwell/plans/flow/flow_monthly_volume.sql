SELECT *, sum(volume) OVER (PARTITION BY station_id, year(month_end)) AS year_volume
FROM (SELECT station_id, last_day(day) AS month_end, count(*) AS days, sum(volume) AS volume
      FROM ${flow_daily_volume} GROUP BY ALL)
