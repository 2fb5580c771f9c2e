-- Latest delivered version of every national key.
WITH t AS (
    SELECT country, param, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
           region, line_no, submitted_at, value
    FROM national_rows
)
SELECT * FROM t
QUALIFY row_number() OVER (
    PARTITION BY country, param, technology, fuel, emission, timeslice, mode_of_operation, year
    ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST, region DESC NULLS LAST) = 1
