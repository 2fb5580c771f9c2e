-- Renewable plants and their resource technologies on every land-region node.
WITH land_nodes AS (
    SELECT DISTINCT country, node FROM (SELECT country, unnest(nodes) AS node FROM spec_countries WHERE land_region AND nodes IS NOT NULL)
    WHERE node IS NOT NULL
    UNION
    SELECT country, country || 'XX' AS node FROM spec_countries WHERE land_region AND nodes IS NULL
),
base_tech AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'TECHNOLOGY'),
first_plant AS (
    SELECT substr(plant, 4, 3) AS fuel, plant, type, ratio FROM spec_plants
    QUALIFY row_number() OVER (PARTITION BY substr(plant, 4, 3) ORDER BY ord) = 1
),
created AS (
    SELECT n.country, n.node, p.fuel, p.type, p.ratio, 'PWR' || p.fuel || n.node || '01' AS technology
    FROM land_nodes n CROSS JOIN first_plant p
    WHERE NOT EXISTS (SELECT 1 FROM base_tech b WHERE b.m = 'PWR' || p.fuel || n.node || '01')
),
r AS (SELECT * FROM created WHERE type = 'RNW'),
e AS (
    SELECT 'OAR' AS direction, 'RNW' || fuel || node AS technology, fuel || node AS fuel, 1 AS mode_of_operation, 1.0 AS value FROM r
    UNION ALL SELECT 'IAR', technology, fuel || node, 1, ratio FROM r
    UNION ALL SELECT 'OAR', technology, 'ELC' || node || '01', 1, 1.0 FROM r
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
