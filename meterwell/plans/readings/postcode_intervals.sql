SELECT object_type, postcode, start_date, end_date, first_day, last_day, sum(rate) AS avg_day
FROM ${in_scope_readings}
GROUP BY ALL
