WITH split AS (
    SELECT region, line_no,
           list_transform(regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
                          lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM supply_sheets
),
typed AS (
    SELECT *, list_transform(cells, lambda cell:
                  try_cast(regexp_extract(cell, '^ *(-?\d{1,18})(\.\d+)? *$', 1) AS BIGINT)) AS numbers
    FROM split
)
SELECT region, line_no, cells[2] AS line_type,
       CASE WHEN line_type = 'levering/rekening' THEN 'actual' WHEN contains(line_type, 'prog') THEN 'forecast'
            ELSE 'other' END AS kind,
       try_cast(numbers[3] AS INT) AS year, numbers[4] AS households, numbers[5] AS businesses, numbers[34] AS demand
FROM typed
WHERE cells[2] <> '' AND numbers[3] BETWEEN 1000 AND 9999
