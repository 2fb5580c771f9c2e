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
