-- National names no crosswalk list maps, with their line and parameter counts.
WITH t AS (
    SELECT country, param,
           CASE WHEN param = 'SpecifiedAnnualDemand' THEN fuel ELSE technology END AS name,
           CASE WHEN param = 'SpecifiedAnnualDemand' THEN 'fuel' ELSE 'technology' END AS ctx
    FROM national_rows
),
d AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS name,
           CASE WHEN kind = 'SpecifiedDemand' THEN 'fuel' ELSE 'technology' END AS ctx
    FROM (SELECT node, kind, unnest(sources) AS source FROM crosswalk
          WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs', 'SpecifiedDemand'))
    WHERE source IS NOT NULL
)
SELECT country, name, count(*) AS lines, count(DISTINCT param) AS params
FROM t
WHERE name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.country = t.country AND d.name = t.name AND d.ctx = t.ctx)
GROUP BY 1, 2
