-- Import, mining, renewable and export technologies of the configured boundary fuels.
WITH f AS (SELECT DISTINCT kind, fuel FROM spec_flows),
e AS (
    SELECT CASE WHEN kind = 'export' THEN 'IAR' ELSE 'OAR' END AS direction,
           CASE kind WHEN 'import' THEN 'IMP' WHEN 'mining' THEN 'MIN' WHEN 'renewable' THEN 'RNW' ELSE 'EXP' END || fuel AS technology,
           fuel, 1 AS mode_of_operation, 1.0 AS value
    FROM f WHERE kind IN ('import', 'mining', 'renewable', 'export')
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
