-- Per country and parameter: named lines, lines the crosswalk maps, and the mapped share.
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
),
n AS (
    SELECT t.country, t.param, t.name, count(*) AS lines,
           bool_or(d.name IS NOT NULL) AS mapped
    FROM t LEFT JOIN d ON d.country = t.country AND d.name = t.name AND d.ctx = t.ctx
    WHERE t.name IS NOT NULL
    GROUP BY t.country, t.param, t.name, t.ctx
)
SELECT country, param, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN mapped THEN lines ELSE 0 END) AS BIGINT) AS mapped_lines,
       count(*) AS names, count(*) FILTER (WHERE mapped) AS mapped_names,
       sum(CASE WHEN mapped THEN lines ELSE 0 END) / sum(lines) AS mapped_share
FROM n GROUP BY country, param
