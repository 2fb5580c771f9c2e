-- Mining and international pool chain of each new non-electric end-use fuel, for the first country.
WITH nodes AS (
    SELECT DISTINCT country, ord, node FROM (SELECT country, ord, unnest(nodes) AS node FROM spec_countries WHERE nodes IS NOT NULL)
    WHERE node IS NOT NULL
    UNION
    SELECT country, ord, country || 'XX' AS node FROM spec_countries WHERE nodes IS NULL
),
base_fuel AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'FUEL'),
f AS (
    SELECT DISTINCT fuel FROM spec_end_uses u
    WHERE fuel <> 'ELC' AND NOT EXISTS (SELECT 1 FROM base_fuel b WHERE b.m = u.fuel)
),
c AS (SELECT country FROM nodes ORDER BY ord, country LIMIT 1),
e AS (
    SELECT 'OAR' AS direction, 'MIN' || f.fuel || c.country AS technology, f.fuel AS fuel, 1 AS mode_of_operation, 1.0 AS value FROM f, c
    UNION ALL SELECT 'OAR', 'MIN' || f.fuel || c.country, f.fuel || c.country, 2, 1.0 FROM f, c
    UNION ALL SELECT 'IAR', 'MIN' || f.fuel || 'INT', f.fuel, 1, 1.0 FROM f, c
    UNION ALL SELECT 'OAR', 'MIN' || f.fuel || 'INT', f.fuel || 'INT', 1, 1.0 FROM f, c
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
