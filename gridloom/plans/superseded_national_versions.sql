-- Delivered lines that lose to a later version of the same national key.
WITH t AS (
    SELECT country, param, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year,
           region, line_no, submitted_at, value
    FROM national_rows
),
w AS (
    SELECT * FROM t
    QUALIFY row_number() OVER (
        PARTITION BY country, param, technology, fuel, emission, timeslice, mode_of_operation, year
        ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST, region DESC NULLS LAST) = 1
)
SELECT t.country, t.param, t.technology, t.fuel, t.emission, t.timeslice, t.mode_of_operation, t.year,
       t.submitted_at, t.line_no, t.value, w.submitted_at AS winner_submitted_at, w.value AS winner_value
FROM t JOIN w
  ON t.country IS NOT DISTINCT FROM w.country AND t.param IS NOT DISTINCT FROM w.param
 AND t.technology IS NOT DISTINCT FROM w.technology AND t.fuel IS NOT DISTINCT FROM w.fuel
 AND t.emission IS NOT DISTINCT FROM w.emission AND t.timeslice IS NOT DISTINCT FROM w.timeslice
 AND t.mode_of_operation IS NOT DISTINCT FROM w.mode_of_operation AND t.year IS NOT DISTINCT FROM w.year
WHERE NOT (t.submitted_at IS NOT DISTINCT FROM w.submitted_at AND t.line_no IS NOT DISTINCT FROM w.line_no
           AND t.value IS NOT DISTINCT FROM w.value AND t.region IS NOT DISTINCT FROM w.region)
