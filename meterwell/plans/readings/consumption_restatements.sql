WITH exports AS (
    SELECT region, year, exported_on, count(*) AS readings, sum(consumption) AS added
    FROM ${exported_pieces} GROUP BY ALL
),
totals AS (SELECT region, year, sum(added) AS total FROM exports GROUP BY ALL)
SELECT exports.*, sum(added) OVER (PARTITION BY region, year ORDER BY exported_on) AS reported,
       CASE WHEN total > 1e-6 THEN reported / total END AS share
FROM exports JOIN totals USING (region, year)
