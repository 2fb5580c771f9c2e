-- Final demand technology of every node per sector and non-electric fuel.
WITH nodes AS (
    SELECT DISTINCT country, ord, node FROM (SELECT country, ord, unnest(nodes) AS node FROM spec_countries WHERE nodes IS NOT NULL)
    WHERE node IS NOT NULL
    UNION
    SELECT country, ord, country || 'XX' AS node FROM spec_countries WHERE nodes IS NULL
),
base_tech AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'TECHNOLOGY'),
t AS (
    SELECT n.node, p.sector, p.fuel, 'DEM' || p.sector || p.fuel || n.node AS technology
    FROM nodes n CROSS JOIN (SELECT DISTINCT sector, fuel FROM spec_end_uses WHERE fuel <> 'ELC') p
    WHERE NOT EXISTS (SELECT 1 FROM base_tech b WHERE b.m = 'DEM' || p.sector || p.fuel || n.node)
),
e AS (
    SELECT 'IAR' AS direction, technology, fuel || node AS fuel, 1 AS mode_of_operation, 1.0 AS value FROM t
    UNION ALL SELECT 'OAR', technology, sector || fuel || node, 1, 1.0 FROM t
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
