WITH days AS (SELECT station_id, day, CASE WHEN samples > 0 THEN volume END AS observed FROM ${flow_daily_volume}),
known AS (FROM days WHERE observed IS NOT NULL)
SELECT days.*, earlier.observed AS carried,
       earlier.observed + coalesce((later.observed - earlier.observed) * (days.day - earlier.day)
                                   / nullif(later.day - earlier.day, 0), 0) AS interpolated
FROM days
ASOF LEFT JOIN known earlier ON days.station_id = earlier.station_id AND days.day >= earlier.day
ASOF LEFT JOIN known later ON days.station_id = later.station_id AND days.day <= later.day
