WITH used AS (SELECT region, year, count(*) AS objects, sum(consumption) AS consumption
              FROM ${yearly_object_consumption} GROUP BY ALL),
reviewed AS (SELECT region, year(review_date) AS year, sum(reviews) AS reviews FROM ${review_counts} GROUP BY ALL),
inhabited AS (SELECT region, year, population FROM ${regional_features} WHERE scenario = 0)
SELECT region, year, coalesce(objects, 0) AS objects, consumption, coalesce(reviews, 0)::BIGINT AS reviews,
       beds AS hotel_beds, population
FROM (SELECT DISTINCT region, year FROM ${dimension_grid})
JOIN ${hotel_capacity} USING (region)
LEFT JOIN used USING (region, year)
LEFT JOIN reviewed USING (region, year)
LEFT JOIN inhabited USING (region, year)
