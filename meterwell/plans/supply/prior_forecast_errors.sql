-- The earlier forecasts against actual supply; the panel model's errors are beyond SQL.
WITH last_lines AS (
    SELECT * FROM ${supply_sheet_read}
    QUALIFY row_number() OVER (PARTITION BY region, kind, year ORDER BY line_no DESC) = 1
), paired AS (
    SELECT unnest(['HB', 'ZB']) AS customer_class, region, year, unnest([a.households, a.businesses]) AS actual,
           unnest([f.households, f.businesses]) AS prior_forecast
    FROM last_lines a JOIN last_lines f USING (region, year)
    WHERE a.kind = 'actual' AND f.kind = 'forecast'
)
SELECT *, actual - prior_forecast AS error, (actual - prior_forecast) / nullif(actual, 0) AS rel_error,
       avg(abs(rel_error)) OVER (PARTITION BY customer_class, region) AS mean_abs_rel_error
FROM paired
