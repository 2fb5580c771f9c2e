-- The shared technology each technology-kind crosswalk entry stands for.
SELECT DISTINCT node, kind, code, substr(node, 1, 3) AS country,
       CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                 WHEN 'SupplyTechs' THEN 'SUP' || code || node
                 ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS technology
FROM crosswalk
WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
