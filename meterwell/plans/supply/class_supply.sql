-- Actual supply and the earlier forecast per class and year, from each sheet's last line of a kind.
WITH latest AS (
    FROM ${supply_sheet_read} QUALIFY line_no = max(line_no) OVER (PARTITION BY region, kind, year)
)
SELECT customer_class, year, sum(volume) FILTER (kind = 'actual') AS actual,
       sum(volume) FILTER (kind = 'forecast') AS prior_forecast
FROM (SELECT kind, year, unnest(['HB', 'ZB']) AS customer_class, unnest([households, businesses])::DOUBLE AS volume
      FROM latest)
GROUP BY ALL
