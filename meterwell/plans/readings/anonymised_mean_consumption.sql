SELECT anonymised, count(year) AS object_years, coalesce(sum(consumption), 0) AS total_consumption,
       avg(consumption) AS mean_consumption
FROM (VALUES (true), (false)) kinds(anonymised)
LEFT JOIN ${yearly_object_consumption} ON anonymised = (region = 'Undetermined')
GROUP BY ALL
