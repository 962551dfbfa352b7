WITH exports AS (
    SELECT object_type, year, 4 * year(exported_on) + quarter(exported_on) AS quarter, sum(consumption) AS added
    FROM ${exported_pieces} GROUP BY ALL
),
aged AS (
    SELECT object_type, year, added, least(greatest(quarter - 4 * year, 0), 20) AS came_at,
           least(greatest(max(quarter) OVER () - 4 * year, 0), 20) AS current_age
    FROM exports
),
factors AS (
    SELECT object_type, age, sum(added) FILTER (came_at <= age) / sum(added) FILTER (came_at < age) AS factor
    FROM (SELECT *, unnest(range(current_age + 1)) AS age FROM aged)
    GROUP BY object_type, age HAVING sum(added) FILTER (came_at < age) > 1e-6
),
latest AS (SELECT object_type, year, current_age::INT AS age, sum(added) AS reported FROM aged GROUP BY ALL),
grown AS (
    SELECT l.*, coalesce(product(f.factor), 1) AS growth_ahead
    FROM latest l LEFT JOIN factors f ON f.object_type IS NOT DISTINCT FROM l.object_type AND f.age > l.age
    GROUP BY ALL
)
SELECT *, reported * growth_ahead AS expected, expected - reported AS unreported FROM grown
