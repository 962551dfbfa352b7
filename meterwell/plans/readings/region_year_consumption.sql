SELECT region, year, count(*) AS objects, sum(consumption) AS consumption
FROM ${yearly_object_consumption}
WHERE region <> 'Undetermined'
GROUP BY ALL
