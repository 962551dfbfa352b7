-- Every sample with its UTC clock time, null where that cannot be read.
SELECT station_id, CASE WHEN isfinite(demand_m3) THEN demand_m3 END AS demand_m3, data_status,
       CASE WHEN regexp_full_match(datetime_utc, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
            THEN try_strptime(datetime_utc, '%Y-%m-%dT%H:%M:%SZ') END AS utc_time
FROM flow_samples
