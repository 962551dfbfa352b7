SELECT region, count(*) AS years, CASE WHEN count(*) > 1 THEN regr_slope(per_person, year) END AS slope,
       avg(per_person) - slope * avg(year) AS intercept
FROM ${consumption_per_person}
WHERE per_person IS NOT NULL
GROUP BY region
