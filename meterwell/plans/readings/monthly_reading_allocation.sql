WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date),
                                     INTERVAL 1 MONTH))::DATE AS month_start
    FROM ${rated_readings}
)
SELECT reading_id, greatest(start_date, month_start) AS piece_start,
       least(end_date, last_day(month_start)) AS piece_end, object_id, region,
       (piece_end - piece_start)::INT AS days,
       CASE WHEN isfinite(volume) THEN days * volume / nullif(end_date - start_date, 0) END AS consumption
FROM months
WHERE NOT (start_date = last_day(month_start) AND end_date > start_date)
