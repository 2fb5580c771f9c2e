-- Agricultural and public water supply of each land region, powered by its nodes.
WITH r AS (SELECT DISTINCT country AS r FROM spec_countries WHERE land_region),
n AS (
    SELECT DISTINCT country AS r, node AS n FROM (SELECT country, unnest(nodes) AS node FROM spec_countries WHERE land_region AND nodes IS NOT NULL)
    WHERE node IS NOT NULL
    UNION
    SELECT country, country || 'XX' FROM spec_countries WHERE land_region AND nodes IS NULL
),
e AS (
    SELECT 'IAR' AS direction, 'DEMAGRGWT' || r AS technology, 'AGRELC' || n || '02' AS fuel, 1 AS mode_of_operation, 0.0173 AS value FROM n
    UNION ALL SELECT 'IAR', 'DEMPUBGWT' || r, 'COMELC' || n || '02', 1, 0.0173 FROM n
    UNION ALL SELECT 'OAR', 'DEMAGRGWT' || r, 'AGRWAT' || r, 1, 1.0 FROM r
    UNION ALL SELECT 'OAR', 'DEMPUBGWT' || r, 'PUBWAT' || r, 1, 1.0 FROM r
    UNION ALL SELECT 'IAR', 'DEMAGRSUR' || r, 'WTRSUR' || r, 1, 1.0 FROM r
    UNION ALL SELECT 'OAR', 'DEMAGRSUR' || r, 'AGRWAT' || r, 1, 1.0 FROM r
    UNION ALL SELECT 'IAR', 'DEMPUBSUR' || r, 'WTRSUR' || r, 1, 1.0 FROM r
    UNION ALL SELECT 'OAR', 'DEMPUBSUR' || r, 'PUBWAT' || r, 1, 1.0 FROM r
    UNION ALL SELECT 'OAR', 'MINPRC' || r, 'WTRPRC' || r, 1, 1.0 FROM r
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
