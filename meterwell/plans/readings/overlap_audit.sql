SELECT object_id, year, days, consumption, region, row_number() OVER (ORDER BY days DESC, object_id, year) AS position
FROM ${yearly_object_consumption}
WHERE days > 365
