WITH kept AS (
    SELECT * FROM ${rated_readings}
    WHERE object_id IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL AND region IS NOT NULL
),
pieces AS (
    SELECT object_id, year::INT AS year, rate,
           least(end_date, make_date(year, 12, 31)) - greatest(start_date, make_date(year, 1, 1)) AS days
    FROM (SELECT *, unnest(range(year(start_date), year(end_date) + 1)) AS year FROM kept)
    WHERE year >= 2010 AND NOT (start_date = make_date(year, 12, 31) AND end_date > start_date)
),
sums AS (
    SELECT object_id, year, sum(rate) AS consumption_per_day, sum(days)::BIGINT AS days,
           sum(days * rate) AS consumption
    FROM pieces GROUP BY ALL
),
attributes AS (
    SELECT object_id, arg_min(estimated, reading_id) AS estimated, arg_min(postcode, reading_id) AS postcode,
           arg_min(city, reading_id) AS city, arg_min(object_type, reading_id) AS object_type,
           arg_min(region, reading_id) AS region
    FROM kept GROUP BY ALL
)
SELECT * FROM sums JOIN attributes USING (object_id)
