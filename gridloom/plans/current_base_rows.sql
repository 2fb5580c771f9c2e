-- One row per base key, the highest line winning.
WITH t AS (
    SELECT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
           line_no, value
    FROM base_rows
)
SELECT table_name, region, technology, fuel, emission, timeslice, mode_of_operation, year, value FROM t
QUALIFY row_number() OVER (
    PARTITION BY table_name, region, technology, fuel, emission, timeslice, mode_of_operation, year
    ORDER BY line_no DESC) = 1
