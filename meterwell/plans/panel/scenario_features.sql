WITH indicators AS (FROM ${modelled_indicators}),
history AS (FROM indicators WHERE scenario = 0 AND year BETWEEN 2011 AND 2018),
scales AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM history GROUP BY feature
),
levels AS (SELECT region, feature, avg(value) AS region_mean FROM history GROUP BY ALL)
SELECT scenario, region, year, feature,
       value * CASE feature
           WHEN 'population' THEN if(year = 2020, 1.02, 1) * if(scenario = 0, 1, 1.157)
           WHEN 'places_to_eat' THEN if(year BETWEEN 2020 AND if(scenario = 0, 2020, 2022), 1.3, 1)
                                     * if(scenario = 0, 1, 1.39)
           ELSE 1 END AS adjusted,
       (adjusted - mean) / spread AS scaled, (region_mean - mean) / spread AS x_between, scaled - x_between AS x_within
FROM indicators JOIN scales USING (feature) LEFT JOIN levels USING (region, feature)
WHERE scenario IN (0, 1, 2) AND year BETWEEN 2019 AND 2026
