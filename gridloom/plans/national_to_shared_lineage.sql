-- Which national names and countries fed each shared technology and parameter.
WITH d AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS source_name,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS technology
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk
          WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
)
SELECT d.technology, n.param, n.country, d.source_name, count(*) AS lines
FROM national_rows n JOIN d ON d.country = n.country AND d.source_name = n.technology
WHERE n.technology IS NOT NULL AND n.param <> 'SpecifiedAnnualDemand'
GROUP BY 1, 2, 3, 4
