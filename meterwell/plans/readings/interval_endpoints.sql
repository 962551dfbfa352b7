SELECT object_type, postcode, start_date, end_date, unnest(['start', 'end']) AS endpoint,
       unnest([start_date, end_date]) AS day, avg_day
FROM ${postcode_intervals}
