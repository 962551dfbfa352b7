SELECT region, count(*) AS readings, sum(volume) AS metered,
       sum(rate * (year(end_date) - year(start_date))) AS lost_by_yearly_split,
       sum(rate) AS gained_by_daily_expansion,
       metered - lost_by_yearly_split AS yearly_split_total,
       metered + gained_by_daily_expansion AS daily_expansion_total
FROM ${rated_readings}
WHERE isfinite(volume) AND end_date > start_date AND region IS NOT NULL
GROUP BY region
