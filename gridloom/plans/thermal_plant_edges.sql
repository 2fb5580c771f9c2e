-- Thermal plants on every land-region node, with the fuel's mining chain where neither the base nor an end use has it.
WITH land_nodes AS (
    SELECT DISTINCT country, node FROM (SELECT country, unnest(nodes) AS node FROM spec_countries WHERE land_region AND nodes IS NOT NULL)
    WHERE node IS NOT NULL
    UNION
    SELECT country, country || 'XX' AS node FROM spec_countries WHERE land_region AND nodes IS NULL
),
base_tech AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'TECHNOLOGY'),
-- Chains of new end-use fuels, claimed by the first country that has a node.
base_fuel AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'FUEL'),
claimed AS (
    SELECT DISTINCT fuel FROM spec_end_uses u
    WHERE fuel <> 'ELC' AND NOT EXISTS (SELECT 1 FROM base_fuel b WHERE b.m = u.fuel)
),
claimer AS (
    SELECT country FROM (
        SELECT country, ord, unnest(coalesce(nodes, [country || 'XX'])) AS node FROM spec_countries
    ) WHERE node IS NOT NULL ORDER BY ord, country LIMIT 1
),
present AS (
    SELECT m FROM base_tech
    UNION SELECT 'MIN' || fuel || country FROM claimed, claimer
    UNION SELECT 'MIN' || fuel || 'INT' FROM claimed, claimer
),
first_plant AS (
    SELECT substr(plant, 4, 3) AS fuel, plant, type, ratio FROM spec_plants
    QUALIFY row_number() OVER (PARTITION BY substr(plant, 4, 3) ORDER BY ord) = 1
),
created AS (
    SELECT n.country, n.node, p.fuel, p.type, p.ratio, 'PWR' || p.fuel || n.node || '01' AS technology
    FROM land_nodes n CROSS JOIN first_plant p
    WHERE NOT EXISTS (SELECT 1 FROM base_tech b WHERE b.m = 'PWR' || p.fuel || n.node || '01')
),
t AS (SELECT * FROM created WHERE type IS NULL OR type <> 'RNW'),
mines AS (
    SELECT DISTINCT fuel, country, 'MIN' || fuel || country AS technology FROM t
    WHERE NOT EXISTS (SELECT 1 FROM present b WHERE b.m = 'MIN' || t.fuel || t.country)
),
pools AS (
    SELECT DISTINCT fuel, 'MIN' || fuel || 'INT' AS technology FROM t
    WHERE NOT EXISTS (SELECT 1 FROM present b WHERE b.m = 'MIN' || t.fuel || 'INT')
),
e AS (
    SELECT 'IAR' AS direction, technology, fuel || 'INT' AS fuel, 1 AS mode_of_operation, ratio AS value FROM t
    UNION ALL SELECT 'IAR', technology, fuel || country, 2, ratio FROM t
    UNION ALL SELECT 'OAR', technology, 'ELC' || node || '01', 1, 1.0 FROM t
    UNION ALL SELECT 'OAR', technology, 'ELC' || node || '01', 2, 1.0 FROM t
    UNION ALL SELECT 'OAR', technology, fuel, 1, 1.0 FROM mines
    UNION ALL SELECT 'OAR', technology, fuel || country, 2, 1.0 FROM mines
    UNION ALL SELECT 'IAR', technology, fuel, 1, 1.0 FROM pools
    UNION ALL SELECT 'OAR', technology, fuel || 'INT', 1, 1.0 FROM pools
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
