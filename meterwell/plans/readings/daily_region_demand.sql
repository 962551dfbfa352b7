SELECT region, day, sum(readings)::BIGINT AS readings, sum(rate) AS volume
FROM ${reading_days}
WHERE region IS NOT NULL
GROUP BY ALL
