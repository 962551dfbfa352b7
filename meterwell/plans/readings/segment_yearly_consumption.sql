SELECT region, right(object_type, 2) || '_' || segment AS object_cluster, year(day)::INT AS year, sum(rate) AS volume
FROM ${reading_days}
WHERE region IS NOT NULL AND segment IS NOT NULL
GROUP BY ALL
