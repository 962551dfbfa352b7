SELECT scenario, region, year,
       sum(coalesce(try_cast(regexp_extract(COLUMNS(* EXCLUDE (scenario, region, year)),
                                            '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE), 0))
FROM region_indicators
WHERE region IS NOT NULL AND year IS NOT NULL
GROUP BY scenario, region, year
