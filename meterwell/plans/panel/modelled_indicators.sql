-- The modelled regions' indicators, one per row.
SELECT scenario, region, year, feature, value
FROM ${regional_features} UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (scenario, region, year))))
WHERE region IN (SELECT region FROM service_regions WHERE modelled)
