-- Rows per file of the harmonised model: each harmonised table (the parameter rules,
-- annual demand and the flat demand profile), every other base table as its current keys, every set.
SELECT 'CapacityFactor' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- CapacityFactor after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, averaged per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, timeslice, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'CapacityFactor'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, timeslice, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur WHERE value IS NOT NULL),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, avg(c.value) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, ts.timeslice, g.year, g.value FROM grouped g CROSS JOIN (SELECT unnest(['S1D1','S1D2','S1D3','S1D4','S2D1','S2D2','S2D3','S2D4']) AS timeslice) ts),
base AS (SELECT region, technology, timeslice, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'CapacityFactor'),
base_cur AS (
    SELECT region, technology, timeslice, year, value FROM base
    QUALIFY row_number() OVER (PARTITION BY region, technology, timeslice, year ORDER BY line_no DESC) = 1
)
SELECT region, technology, timeslice, year, value FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT b.* FROM base_cur b
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology AND u.timeslice IS NOT DISTINCT FROM b.timeslice AND u.year IS NOT DISTINCT FROM b.year)
)
WHERE year BETWEEN 2022 AND 2050
)) AS rows
UNION ALL
SELECT 'CapacityToActivityUnit' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- CapacityToActivityUnit after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, averaged per shared technology,
-- upserted into the base table.
WITH nat AS (
    SELECT country, technology, submitted_at, line_no, value
    FROM national_rows WHERE param = 'CapacityToActivityUnit'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, avg(c.value) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared
),
upd AS (SELECT g.region, g.technology, g.value FROM grouped g ),
base AS (SELECT region, technology, line_no, value FROM base_rows WHERE table_name = 'CapacityToActivityUnit'),
base_cur AS (
    SELECT region, technology, value FROM base
    QUALIFY row_number() OVER (PARTITION BY region, technology ORDER BY line_no DESC) = 1
)
SELECT region, technology, value FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT b.* FROM base_cur b
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology)
)
)) AS rows
UNION ALL
SELECT 'CapitalCost' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- CapitalCost after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'CapitalCost'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, coalesce(sum(c.value), 0.0) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, g.year, g.value FROM grouped g ),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'CapitalCost'),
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
)) AS rows
UNION ALL
SELECT 'FixedCost' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- FixedCost after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'FixedCost'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, coalesce(sum(c.value), 0.0) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, g.year, g.value FROM grouped g ),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'FixedCost'),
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
)) AS rows
UNION ALL
SELECT 'VariableCost' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- VariableCost after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'VariableCost'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, mode_of_operation, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, coalesce(sum(c.value), 0.0) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, m.mode_of_operation, g.year, g.value FROM grouped g CROSS JOIN (SELECT unnest([1, 2]) AS mode_of_operation) m),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'VariableCost'),
base_cur AS (
    SELECT region, technology, mode_of_operation, year, value FROM base
    QUALIFY row_number() OVER (PARTITION BY region, technology, mode_of_operation, year ORDER BY line_no DESC) = 1
)
SELECT region, technology, mode_of_operation, year, value FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT b.* FROM base_cur b
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology AND u.mode_of_operation IS NOT DISTINCT FROM b.mode_of_operation AND u.year IS NOT DISTINCT FROM b.year)
)
WHERE year BETWEEN 2022 AND 2050
)) AS rows
UNION ALL
SELECT 'EmissionActivityRatio' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- EmissionActivityRatio after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, averaged per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, emission, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'EmissionActivityRatio'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, emission, mode_of_operation, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, avg(c.value) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, 'CO2' AS emission, m.mode_of_operation, g.year, g.value FROM grouped g CROSS JOIN (SELECT unnest([1, 2]) AS mode_of_operation) m),
base AS (SELECT region, technology, emission, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'EmissionActivityRatio'),
base_cur AS (
    SELECT region, technology, emission, mode_of_operation, year, value FROM base
    QUALIFY row_number() OVER (PARTITION BY region, technology, emission, mode_of_operation, year ORDER BY line_no DESC) = 1
)
SELECT region, technology, emission, mode_of_operation, year, value FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT b.* FROM base_cur b
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology AND u.emission IS NOT DISTINCT FROM b.emission AND u.mode_of_operation IS NOT DISTINCT FROM b.mode_of_operation AND u.year IS NOT DISTINCT FROM b.year)
)
WHERE year BETWEEN 2022 AND 2050
)) AS rows
UNION ALL
SELECT 'ResidualCapacity' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- ResidualCapacity after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'ResidualCapacity'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, coalesce(sum(c.value), 0.0) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, g.year, g.value FROM grouped g ),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'ResidualCapacity'),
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
)) AS rows
UNION ALL
SELECT 'OperationalLife' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- OperationalLife after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology,
-- upserted into the base table.
WITH nat AS (
    SELECT country, technology, submitted_at, line_no, value
    FROM national_rows WHERE param = 'OperationalLife'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, coalesce(sum(c.value), 0.0) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared
),
upd AS (SELECT g.region, g.technology, g.value FROM grouped g ),
base AS (SELECT region, technology, line_no, value FROM base_rows WHERE table_name = 'OperationalLife'),
base_cur AS (
    SELECT region, technology, value FROM base
    QUALIFY row_number() OVER (PARTITION BY region, technology ORDER BY line_no DESC) = 1
)
SELECT region, technology, value FROM (
    SELECT * FROM upd
    UNION ALL
    SELECT b.* FROM base_cur b
    WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology)
)
)) AS rows
UNION ALL
SELECT 'TotalAnnualMaxCapacity' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- TotalAnnualMaxCapacity after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, summed per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'TotalAnnualMaxCapacity'
),
cur AS (
    SELECT * FROM nat WHERE technology IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
kept AS (SELECT * FROM cur),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS technology,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
grouped AS (
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, coalesce(sum(c.value), 0.0) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, g.year, g.value FROM grouped g ),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'TotalAnnualMaxCapacity'),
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
)) AS rows
UNION ALL
SELECT 'AvailabilityFactor' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- AvailabilityFactor after national deliveries override the base model: current national
-- versions, mapped through the crosswalk, averaged per shared technology and year,
-- upserted into the base table, kept within 2022-2050.
WITH nat AS (
    SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'AvailabilityFactor'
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
    SELECT 'GLOBAL' AS region, d.shared AS technology, c.year, avg(c.value) AS value
    FROM kept c JOIN dict d USING (country, technology)
    GROUP BY d.shared, c.year
),
upd AS (SELECT g.region, g.technology, g.year, g.value FROM grouped g ),
base AS (SELECT region, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value FROM base_rows WHERE table_name = 'AvailabilityFactor'),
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
)) AS rows
UNION ALL
SELECT 'TotalTechnologyAnnualActivityUpperLimit' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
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
)) AS rows
UNION ALL
SELECT 'SpecifiedAnnualDemand' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- SpecifiedAnnualDemand from national demands: current versions mapped to shared
-- demand fuels, averaged per fuel and year within 2022-2050.
WITH nat AS (
    SELECT country, fuel, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value
    FROM national_rows WHERE param = 'SpecifiedAnnualDemand'
),
cur AS (
    SELECT * FROM nat WHERE fuel IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, fuel, year
                               ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS fuel,
           code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END AS shared
    FROM (SELECT node, code, unnest(sources) AS source FROM crosswalk WHERE kind = 'SpecifiedDemand')
    WHERE source IS NOT NULL
)
SELECT 'GLOBAL' AS region, d.shared AS fuel, c.year, avg(c.value) AS value
FROM cur c JOIN dict d USING (country, fuel)
WHERE c.year BETWEEN 2022 AND 2050
GROUP BY d.shared, c.year
)) AS rows
UNION ALL
SELECT 'SpecifiedDemandProfile' AS name, 'parameter' AS kind, (SELECT count(*) FROM (
-- Flat SpecifiedDemandProfile: every demand fuel gets 1/8 in each timeslice of 2022-2050.
WITH f AS (
    SELECT DISTINCT code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END AS fuel
    FROM crosswalk WHERE kind = 'SpecifiedDemand'
)
SELECT 'GLOBAL' AS region, f.fuel, ts.timeslice, CAST(y.range AS INTEGER) AS year, CAST(0.125 AS DOUBLE) AS value
FROM f
CROSS JOIN (SELECT unnest(['S1D1','S1D2','S1D3','S1D4','S2D1','S2D2','S2D3','S2D4']) AS timeslice) ts
CROSS JOIN range(2022, 2051) y
)) AS rows
UNION ALL
SELECT table_name AS name, 'parameter' AS kind, count(*) AS rows
FROM (SELECT DISTINCT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER), TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) FROM base_rows
      WHERE table_name NOT IN ('CapacityFactor', 'CapacityToActivityUnit', 'CapitalCost', 'FixedCost', 'VariableCost', 'EmissionActivityRatio', 'ResidualCapacity', 'OperationalLife', 'TotalAnnualMaxCapacity', 'AvailabilityFactor', 'TotalTechnologyAnnualActivityUpperLimit', 'SpecifiedAnnualDemand', 'SpecifiedDemandProfile'))
GROUP BY 1
UNION ALL
SELECT set_name AS name, 'set' AS kind,
       count(DISTINCT CASE WHEN length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
                           THEN regexp_replace(value, '^\s+|\s+$', '', 'g') END) AS rows
FROM base_members GROUP BY 1
