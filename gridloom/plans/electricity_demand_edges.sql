-- Electricity demand technologies per node and sector, per model year.
WITH nodes AS (
    SELECT DISTINCT country, ord, node FROM (SELECT country, ord, unnest(nodes) AS node FROM spec_countries WHERE nodes IS NOT NULL)
    WHERE node IS NOT NULL
    UNION
    SELECT country, ord, country || 'XX' AS node FROM spec_countries WHERE nodes IS NULL
),
base_tech AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'TECHNOLOGY'),
s AS (SELECT DISTINCT sector FROM spec_end_uses WHERE fuel = 'ELC'),
t AS (
    SELECT n.node, s.sector, 'DEM' || s.sector || 'ELC' || n.node || '02' AS technology
    FROM nodes n CROSS JOIN s
    WHERE NOT EXISTS (SELECT 1 FROM base_tech b WHERE b.m = 'DEM' || s.sector || 'ELC' || n.node || '02')
),
e AS (
    SELECT 'IAR' AS direction, technology, 'ELC' || node || '02' AS fuel, 1 AS mode_of_operation, 1.0 AS value FROM t
    UNION ALL
    SELECT 'OAR', technology, sector || 'ELC' || node || '02', 1, 1.0 FROM t
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
