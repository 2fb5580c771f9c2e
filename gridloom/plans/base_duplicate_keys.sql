-- Base keys written on more than one line, with their distinct values and the kept one.
WITH t AS (
    SELECT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
           line_no, value
    FROM base_rows
),
k AS (
    SELECT table_name, region, technology, fuel, emission, timeslice, mode_of_operation, year,
           count(*) AS lines, count(DISTINCT value) AS distinct_values
    FROM t GROUP BY ALL HAVING count(*) >= 2
),
w AS (
    SELECT * FROM t
    QUALIFY row_number() OVER (
        PARTITION BY table_name, region, technology, fuel, emission, timeslice, mode_of_operation, year
        ORDER BY line_no DESC) = 1
)
SELECT k.*, w.value AS kept_value
FROM k JOIN w
  ON k.table_name IS NOT DISTINCT FROM w.table_name AND k.region IS NOT DISTINCT FROM w.region
 AND k.technology IS NOT DISTINCT FROM w.technology AND k.fuel IS NOT DISTINCT FROM w.fuel
 AND k.emission IS NOT DISTINCT FROM w.emission AND k.timeslice IS NOT DISTINCT FROM w.timeslice
 AND k.mode_of_operation IS NOT DISTINCT FROM w.mode_of_operation AND k.year IS NOT DISTINCT FROM w.year
