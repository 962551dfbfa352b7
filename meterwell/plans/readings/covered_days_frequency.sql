SELECT days, count(*) AS object_years, row_number() OVER (ORDER BY count(*), days) AS position
FROM ${yearly_object_consumption}
GROUP BY days
