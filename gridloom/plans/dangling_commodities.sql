-- Fuels some technology consumes but none produces.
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
e AS (SELECT * FROM cur WHERE fuel IS NOT NULL AND value IS NOT NULL AND value <> 0)
SELECT fuel, count(DISTINCT technology) AS consumers, min(year) AS first_year, max(year) AS last_year
FROM e
WHERE table_name = 'InputActivityRatio'
  AND fuel NOT IN (SELECT fuel FROM e WHERE table_name = 'OutputActivityRatio')
GROUP BY fuel
