-- The in-scope readings that are active on each day from 2010, per postcode and type, and their summed rates.
SELECT * FROM (
    SELECT postcode, object_type, day, count(*) AS readings, sum(rate) AS rate
    FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS day FROM ${in_scope_readings})
    WHERE day >= DATE '2010-01-01'
    GROUP BY ALL
) JOIN postcode_regions USING (postcode)
