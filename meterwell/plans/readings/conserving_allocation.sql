WITH pieces AS (
    SELECT *, least(end_date, make_date(year + 1, 1, 1)) - greatest(start_date, make_date(year, 1, 1)) AS days
    FROM (SELECT *, unnest(range(year(start_date), year(end_date) + 1)) AS year
          FROM meter_readings WHERE isfinite(volume) AND end_date >= start_date)
)
SELECT reading_id, year::INT AS year, object_id, days::INT AS days,
       if(start_date = end_date, volume, volume * days / (end_date - start_date)) AS consumption
FROM pieces
WHERE days > 0 OR start_date = end_date
