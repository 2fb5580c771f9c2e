-- What a harmonisation run does to each parameter key of the harmonised tables:
-- 'updated' (a base key gets a national value), 'added' (a new key), 'kept' (a base key
-- within the horizon, or of a yearless table, that no delivery touches) or 'removed'
-- (a base key outside the horizon, or of a table that is replaced whole).
WITH dict AS (
    SELECT DISTINCT substr(node, 1, 3) AS country, source AS name, kind,
           CASE kind WHEN 'PowerPlants' THEN 'PWR' || code || node || '01'
                     WHEN 'SupplyTechs' THEN 'SUP' || code || node
                     ELSE 'DEM' || code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END END AS shared
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk WHERE kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs'))
    WHERE source IS NOT NULL
),
cur0 AS (
    SELECT * FROM (SELECT country, technology, timeslice, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'CapacityFactor')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, timeslice, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g0 AS (
    SELECT d.shared AS technology, c.year AS year, avg(c.value) AS value
    FROM (SELECT * FROM cur0 WHERE value IS NOT NULL) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants')
    GROUP BY d.shared, c.year
),
cur1 AS (
    SELECT * FROM (SELECT country, technology, submitted_at, line_no, value FROM national_rows WHERE param = 'CapacityToActivityUnit')
    WHERE technology IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g1 AS (
    SELECT d.shared AS technology, NULL AS year, avg(c.value) AS value
    FROM (SELECT * FROM cur1) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared
),
cur2 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'CapitalCost')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g2 AS (
    SELECT d.shared AS technology, c.year AS year, coalesce(sum(c.value), 0.0) AS value
    FROM (SELECT * FROM cur2) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur3 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'FixedCost')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g3 AS (
    SELECT d.shared AS technology, c.year AS year, coalesce(sum(c.value), 0.0) AS value
    FROM (SELECT * FROM cur3) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur4 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'VariableCost')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, mode_of_operation, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g4 AS (
    SELECT d.shared AS technology, c.year AS year, coalesce(sum(c.value), 0.0) AS value
    FROM (SELECT * FROM cur4) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur5 AS (
    SELECT * FROM (SELECT country, technology, emission, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'EmissionActivityRatio')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, emission, mode_of_operation, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g5 AS (
    SELECT d.shared AS technology, c.year AS year, avg(c.value) AS value
    FROM (SELECT * FROM cur5) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur6 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'ResidualCapacity')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g6 AS (
    SELECT d.shared AS technology, c.year AS year, coalesce(sum(c.value), 0.0) AS value
    FROM (SELECT * FROM cur6) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur7 AS (
    SELECT * FROM (SELECT country, technology, submitted_at, line_no, value FROM national_rows WHERE param = 'OperationalLife')
    WHERE technology IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country, technology ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g7 AS (
    SELECT d.shared AS technology, NULL AS year, coalesce(sum(c.value), 0.0) AS value
    FROM (SELECT * FROM cur7) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared
),
cur8 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'TotalAnnualMaxCapacity')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g8 AS (
    SELECT d.shared AS technology, c.year AS year, coalesce(sum(c.value), 0.0) AS value
    FROM (SELECT * FROM cur8) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur9 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'AvailabilityFactor')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g9 AS (
    SELECT d.shared AS technology, c.year AS year, avg(c.value) AS value
    FROM (SELECT * FROM cur9 WHERE value IS NOT NULL) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
cur10 AS (
    SELECT * FROM (SELECT country, technology, TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, submitted_at, line_no, value FROM national_rows WHERE param = 'TotalTechnologyAnnualActivityUpperLimit')
    WHERE technology IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2022 AND 2050
    QUALIFY row_number() OVER (PARTITION BY country, technology, year ORDER BY submitted_at DESC, line_no DESC, value DESC NULLS LAST) = 1
),
g10 AS (
    SELECT d.shared AS technology, c.year AS year, sum(c.value) AS value
    FROM (SELECT * FROM cur10 WHERE value IS NOT NULL) c
    JOIN dict d ON d.country = c.country AND d.name = c.technology AND d.kind IN ('PowerPlants', 'SupplyTechs', 'FinalTechs')
    GROUP BY d.shared, c.year
),
demand AS (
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
),
profile AS (
-- Flat SpecifiedDemandProfile: every demand fuel gets 1/8 in each timeslice of 2022-2050.
WITH f AS (
    SELECT DISTINCT code || node || CASE WHEN ends_with(code, 'ELC') THEN '02' ELSE '' END AS fuel
    FROM crosswalk WHERE kind = 'SpecifiedDemand'
)
SELECT 'GLOBAL' AS region, f.fuel, ts.timeslice, CAST(y.range AS INTEGER) AS year, CAST(0.125 AS DOUBLE) AS value
FROM f
CROSS JOIN (SELECT unnest(['S1D1','S1D2','S1D3','S1D4','S2D1','S2D2','S2D3','S2D4']) AS timeslice) ts
CROSS JOIN range(2022, 2051) y
),
upd AS (
    

    SELECT 'CapacityFactor' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, x.ts AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g0 g CROSS JOIN (SELECT unnest(['S1D1','S1D2','S1D3','S1D4','S2D1','S2D2','S2D3','S2D4']) AS ts) x    UNION ALL
    SELECT 'CapacityToActivityUnit' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, CAST(NULL AS INTEGER) AS year, g.value FROM g1 g     UNION ALL
    SELECT 'CapitalCost' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g2 g     UNION ALL
    SELECT 'FixedCost' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g3 g     UNION ALL
    SELECT 'VariableCost' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(x.m AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g4 g CROSS JOIN (SELECT unnest([1, 2]) AS m) x    UNION ALL
    SELECT 'EmissionActivityRatio' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, 'CO2' AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(x.m AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g5 g CROSS JOIN (SELECT unnest([1, 2]) AS m) x    UNION ALL
    SELECT 'ResidualCapacity' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g6 g     UNION ALL
    SELECT 'OperationalLife' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, CAST(NULL AS INTEGER) AS year, g.value FROM g7 g     UNION ALL
    SELECT 'TotalAnnualMaxCapacity' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g8 g UNION ALL
    SELECT 'AvailabilityFactor' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g9 g UNION ALL
    SELECT 'TotalTechnologyAnnualActivityUpperLimit' AS table_name, 'GLOBAL' AS region, g.technology AS technology, CAST(NULL AS VARCHAR) AS fuel, CAST(NULL AS VARCHAR) AS emission, CAST(NULL AS VARCHAR) AS timeslice, CAST(NULL AS INTEGER) AS mode_of_operation, g.year AS year, g.value FROM g10 g UNION ALL
    SELECT 'SpecifiedAnnualDemand', region, CAST(NULL AS VARCHAR), fuel, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), year, value FROM demand UNION ALL
    SELECT 'SpecifiedDemandProfile', region, CAST(NULL AS VARCHAR), fuel, CAST(NULL AS VARCHAR), timeslice, CAST(NULL AS INTEGER), year, value FROM profile
),
base AS (
    SELECT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS mode_of_operation,
           TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS year, line_no, value
    FROM base_rows WHERE table_name IN ('CapacityFactor', 'CapacityToActivityUnit', 'CapitalCost', 'FixedCost', 'VariableCost', 'EmissionActivityRatio', 'ResidualCapacity', 'OperationalLife', 'TotalAnnualMaxCapacity', 'AvailabilityFactor', 'TotalTechnologyAnnualActivityUpperLimit', 'SpecifiedAnnualDemand', 'SpecifiedDemandProfile')
),
base_cur AS (
    SELECT * EXCLUDE (line_no) FROM base
    QUALIFY row_number() OVER (PARTITION BY table_name, region, technology, fuel, emission, timeslice, mode_of_operation, year ORDER BY line_no DESC) = 1
)
SELECT coalesce(u.table_name, b.table_name) AS table_name,
       coalesce(u.region, b.region) AS region, coalesce(u.technology, b.technology) AS technology, coalesce(u.fuel, b.fuel) AS fuel, coalesce(u.emission, b.emission) AS emission, coalesce(u.timeslice, b.timeslice) AS timeslice, coalesce(u.mode_of_operation, b.mode_of_operation) AS mode_of_operation, coalesce(u.year, b.year) AS year,
       b.value AS base_value, u.value AS new_value,
       CASE WHEN b.table_name IS NOT NULL AND u.table_name IS NOT NULL THEN 'updated'
            WHEN u.table_name IS NOT NULL THEN 'added'
            WHEN b.table_name IN ('SpecifiedAnnualDemand', 'SpecifiedDemandProfile') THEN 'removed'
            WHEN b.table_name IN ('CapacityToActivityUnit', 'OperationalLife') OR b.year BETWEEN 2022 AND 2050 THEN 'kept'
            ELSE 'removed' END AS change
FROM base_cur b FULL OUTER JOIN upd u
  ON u.table_name = b.table_name AND u.region IS NOT DISTINCT FROM b.region AND u.technology IS NOT DISTINCT FROM b.technology AND u.fuel IS NOT DISTINCT FROM b.fuel AND u.emission IS NOT DISTINCT FROM b.emission AND u.timeslice IS NOT DISTINCT FROM b.timeslice AND u.mode_of_operation IS NOT DISTINCT FROM b.mode_of_operation AND u.year IS NOT DISTINCT FROM b.year
