WITH history AS (
    SELECT *, if(year = 2018, 'test', 'train') AS split
    FROM ${modelled_indicators} WHERE scenario = 0 AND year BETWEEN 2011 AND 2018
),
scales AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM history WHERE split = 'train' GROUP BY feature
),
parts AS (
    SELECT region, year, feature, split, (value - mean) / spread AS scaled,
           avg((value - mean) / spread) OVER (PARTITION BY region, feature, split) AS x_between
    FROM history JOIN scales USING (feature)
),
classed AS (
    SELECT unnest(CASE WHEN feature IN ('high_income', 'built_1965_to_1975') THEN ['HB']
                       WHEN feature IN ('households_wo_children', 'number_of_jobs', 'places_to_eat') THEN ['ZB']
                       ELSE ['HB', 'ZB'] END) AS customer_class, *
    FROM parts
)
SELECT classed.*, scaled - x_between AS x_within, volume AS target
FROM classed LEFT JOIN ${class_targets} USING (customer_class, region, year)
