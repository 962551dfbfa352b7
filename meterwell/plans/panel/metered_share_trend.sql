WITH grid AS (
    SELECT customer_class, unnest(range(2013, 2027))::INT AS year FROM (VALUES ('HB'), ('ZB')) classes(customer_class)
),
volumes AS (SELECT customer_class, year, sum(volume) AS volume FROM ${class_targets} GROUP BY ALL),
measured AS (
    SELECT customer_class, year, CASE WHEN year <= 2018 THEN volume END AS metered,
           CASE WHEN year <= 2018 THEN actual END AS supplied, metered / nullif(supplied, 0) AS ratio
    FROM grid
    LEFT JOIN volumes USING (customer_class, year)
    LEFT JOIN ${class_supply} USING (customer_class, year)
),
trends AS (
    SELECT customer_class, CASE WHEN count(ratio) > 1 THEN regr_slope(ratio, year) END AS slope,
           max(ratio) FILTER (year = 2018) AS last_ratio
    FROM measured GROUP BY ALL
)
SELECT customer_class, year, metered, supplied,
       if(year <= 2018, ratio, last_ratio + slope * (year - 2018)) AS share, slope
FROM measured JOIN trends USING (customer_class)
