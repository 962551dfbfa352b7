WITH supplied AS (
    SELECT region, year, demand FROM ${supply_sheet_read}
    WHERE kind = 'actual'
    QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY line_no DESC) = 1
), people AS (
    SELECT region, year, population FROM ${regional_features} WHERE scenario = 0
)
SELECT s.region, s.year, s.demand, p.population,
    s.demand / nullif(s_before.demand, 0) - 1 AS demand_growth,
    p.population / nullif(p_before.population, 0) - 1 AS population_growth,
    demand_growth - population_growth AS growth_gap
FROM supplied s
LEFT JOIN supplied s_before ON s_before.region = s.region AND s_before.year = s.year - 1
LEFT JOIN people p ON p.region = s.region AND p.year = s.year
LEFT JOIN people p_before ON p_before.region = s.region AND p_before.year = s.year - 1
