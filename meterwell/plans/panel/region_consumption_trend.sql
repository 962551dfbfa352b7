SELECT customer_class, region, count(*) AS years, CASE WHEN count(*) > 1 THEN regr_slope(volume, year) END AS slope,
       avg(volume) - slope * avg(year) AS intercept, intercept + slope * 2018 AS fitted_2018
FROM ${class_targets}
WHERE year BETWEEN 2011 AND 2018
GROUP BY customer_class, region
