WITH kept AS (
    SELECT * FROM meter_readings
    WHERE object_id IS NOT NULL AND isfinite(volume) AND end_date > start_date
    QUALIFY row_number() OVER (PARTITION BY object_id, start_date, end_date ORDER BY reading_id) = 1
), linked AS (
    SELECT *, lag(estimated) OVER by_period = 'Y' AND lag(end_date) OVER by_period = start_date AS continues
    FROM kept WINDOW by_period AS (PARTITION BY object_id ORDER BY start_date, end_date)
), chained AS (
    SELECT *, last_value(if(continues, NULL, reading_id) IGNORE NULLS)
                  OVER (PARTITION BY object_id ORDER BY start_date, end_date) AS chain_id
    FROM linked
)
SELECT reading_id, object_id, start_date, end_date, volume, chain_id,
       count(*) OVER chain > 1 AND arg_max(estimated IS NOT DISTINCT FROM 'N', start_date) OVER chain AS settled,
       if(settled, sum(volume) OVER chain * (end_date - start_date) / sum(end_date - start_date) OVER chain, volume)
           AS settled_volume
FROM chained WINDOW chain AS (PARTITION BY chain_id)
