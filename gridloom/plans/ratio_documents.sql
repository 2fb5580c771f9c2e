-- Current ratio rows per table in key order, packed into documents of 10,000 items.
WITH t AS (
    SELECT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
           line_no, value
    FROM base_rows WHERE table_name IN ('InputActivityRatio', 'OutputActivityRatio')
),
cur AS (
    SELECT * FROM t
    QUALIFY row_number() OVER (
        PARTITION BY table_name, region, technology, fuel, emission, timeslice, mode_of_operation, year
        ORDER BY line_no DESC) = 1
),
n AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name
        ORDER BY region NULLS FIRST, technology NULLS FIRST, fuel NULLS FIRST, emission NULLS FIRST,
                 timeslice NULLS FIRST, mode_of_operation NULLS FIRST, year NULLS FIRST) - 1 AS pos
    FROM cur
)
SELECT table_name, CAST(pos // 10000 AS BIGINT) AS bundle, count(*) AS item_count,
       list({'c': [region, technology, fuel, CAST(mode_of_operation AS VARCHAR), CAST(year AS VARCHAR)], 'v': value}
            ORDER BY pos) AS items
FROM n GROUP BY 1, 2
