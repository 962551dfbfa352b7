SELECT region, year, value AS population, volume, volume / nullif(value, 0) AS per_person
FROM ${modelled_indicators} LEFT JOIN (FROM ${class_targets} WHERE customer_class = 'HB') USING (region, year)
WHERE scenario = 0 AND feature = 'population' AND year BETWEEN 2011 AND 2018
