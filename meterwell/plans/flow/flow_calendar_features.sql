WITH easters AS (
    SELECT unnest(['2010-04-04', '2011-04-24', '2012-04-08', '2013-03-31', '2014-04-20', '2015-04-05', '2016-03-27',
                   '2017-04-16', '2018-04-01', '2019-04-21', '2020-04-12'])::DATE AS easter
),
days AS (
    SELECT *, make_date(year(day), 4, if(year(day) <= 2013, 30, 27)) AS royal
    FROM ${flow_daily_volume} JOIN easters ON year(easter) = year(day)
)
SELECT station_id, day, volume, year(day)::INT AS year, month(day)::INT AS month, week(day)::INT AS iso_week,
       dayofyear(day)::INT AS day_of_year, day(last_day(day))::INT AS days_in_month, (isodow(day) - 1)::INT AS weekday,
       (strftime(day, '%m-%d') IN ('01-01', '12-25', '12-26') OR day - easter IN (-2, 0, 1, 39, 49, 50)
        OR (strftime(day, '%m-%d') = '05-05' AND year % 5 = 0)
        OR day = if(isodow(royal) = 7, royal - 1, royal))::INT AS is_holiday,
       (weekday = 0)::INT AS weekday_0, (weekday = 1)::INT AS weekday_1, (weekday = 2)::INT AS weekday_2,
       (weekday = 3)::INT AS weekday_3, (weekday = 4)::INT AS weekday_4, (weekday = 5)::INT AS weekday_5,
       (weekday = 6)::INT AS weekday_6
FROM days
