-- TotalTechnologyAnnualActivityUpperLimit after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'TotalTechnologyAnnualActivityUpperLimit'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur WHERE value IS NOT NULL),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, sum(c.value) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, g.year, g.value FROM grouped g ),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'TotalTechnologyAnnualActivityUpperLimit'),
base_cur AS (
    SELECT region, technology, year, value FROM base
    QUALIFY row_number() OVER (PARTITION BY region, technology, year ORDER BY line_no DESC) = 1
)
SELECT region, technology, year, value FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT b.* FROM base_cur b
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology AND u.year IS NOT DISTINCT FROM b.year)
)
WHERE year BETWEEN 2022 AND 2050
