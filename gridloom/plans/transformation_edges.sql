-- Input and output edges of the configured transformation lines, per model year.
WITH e AS (
    SELECT 'IAR' AS direction, technology, in_fuel AS fuel, mode AS mode_of_operation, iar AS value
    FROM spec_transformations WHERE in_fuel IS NOT NULL AND in_fuel <> '' AND technology IS NOT NULL
    UNION ALL
    SELECT 'OAR', technology, out_fuel, mode, oar
    FROM spec_transformations WHERE out_fuel IS NOT NULL AND out_fuel <> '' AND technology IS NOT NULL
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year,
       CAST(value AS DOUBLE) AS value
FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
WHERE value IS NULL OR value <> 0
