-- Lines, deliveries, current keys, year range and quality counts per country and parameter.
WITH t AS (
    SELECT country, param, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS m, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS y, submitted_at, value
    FROM national_rows
),
k AS (
    SELECT country, param, count(*) AS current_keys
    FROM (SELECT DISTINCT country, param, technology, fuel, emission, timeslice, m, y FROM t)
    GROUP BY 1, 2
),
s AS (
    SELECT country, param, count(*) AS lines, count(DISTINCT submitted_at) AS deliveries,
           min(y) AS min_year, max(y) AS max_year,
           count(*) FILTER (WHERE y < 2022 OR y > 2050) AS outside_horizon,
           count(*) FILTER (WHERE value IS NULL) AS null_values
    FROM t GROUP BY 1, 2
)
SELECT s.country, s.param, s.lines, s.deliveries, k.current_keys, s.min_year, s.max_year,
       s.outside_horizon, s.null_values
FROM s JOIN k USING (country, param)
