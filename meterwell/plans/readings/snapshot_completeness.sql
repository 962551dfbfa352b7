WITH staged AS (
    SELECT stage, snapshot.* REPLACE (CASE WHEN NOT isnan(yearly_volume) THEN yearly_volume END AS yearly_volume)
    FROM (VALUES ('in_scope'), ('counted')) stages(stage)
    LEFT JOIN object_snapshot snapshot
      ON coalesce(object_type, '') NOT IN ('ENG', 'IND', 'GZB') AND (stage = 'in_scope' OR reading_count IS NOT NULL)
),
counted AS (
    SELECT stage, {'total_rows': count(object_id), 'present': count(COLUMNS(* EXCLUDE (stage))),
                   'zeros': count(CASE WHEN try_cast(COLUMNS(* EXCLUDE (stage)) AS DOUBLE) = 0 THEN 1 END)} AS "\0"
    FROM staged GROUP BY stage
)
SELECT stage, column_name, counts.total_rows, counts.total_rows - counts.present AS "nulls",
       if(column_name IN ('reading_count', 'yearly_volume'), counts.zeros, 0) AS zeros,
       round_even(10000 * counts.present / nullif(counts.total_rows, 0), 0) / 100 AS percent_present
FROM counted UNPIVOT (counts FOR column_name IN (COLUMNS(* EXCLUDE (stage))))
