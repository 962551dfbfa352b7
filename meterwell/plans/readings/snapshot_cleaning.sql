WITH typed AS (
    SELECT object_id, object_type, status, reading_count,
           CASE WHEN isfinite(yearly_volume) THEN yearly_volume ELSE 0 END AS yearly_volume,
           try_cast(regexp_extract(COLUMNS('reference_.*|type_since'), '^\d{4}-\d\d-\d\d$') AS DATE)
    FROM object_snapshot
    WHERE coalesce(object_type, '') NOT IN ('ENG', 'IND', 'GZB') AND reading_count IS NOT NULL
)
SELECT *, year(type_since)::INT AS since_year, month(type_since)::INT AS since_month, day(type_since)::INT AS since_day
FROM typed
WHERE type_since BETWEEN DATE '2010-01-01' AND DATE '2020-08-31'
