-- The yearly pieces of the object-year table, each with the export that brought it.
SELECT region, object_type, exported_on, year::INT AS year,
       rate * (least(end_date, make_date(year, 12, 31)) - greatest(start_date, make_date(year, 1, 1))) AS consumption
FROM (SELECT *, unnest(range(year(start_date), year(end_date) + 1)) AS year
      FROM ${rated_readings} WHERE object_id IS NOT NULL AND region IS NOT NULL)
WHERE year >= 2010 AND NOT (start_date = make_date(year, 12, 31) AND end_date > start_date)
