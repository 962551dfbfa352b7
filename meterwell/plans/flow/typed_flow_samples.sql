SELECT station_id, utc_time AS sample_time, demand_m3, data_status, utc_time IS NOT NULL AS time_valid
FROM ${timed_samples}
