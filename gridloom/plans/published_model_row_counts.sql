-- Rows per published file: every base table carried over as its current keys, except
-- CapacityToActivityUnit, rebuilt with one row per PWR technology; every set as its
-- distinct trimmed members.
WITH tech AS (
    SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS m FROM base_members WHERE set_name = 'TECHNOLOGY'
),
params AS (
    SELECT table_name AS name, 'parameter' AS kind, count(*) AS rows, 'base' AS source
    FROM (SELECT DISTINCT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER), TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) FROM base_rows
          WHERE table_name <> 'CapacityToActivityUnit')
    GROUP BY 1
    UNION ALL
    SELECT 'CapacityToActivityUnit', 'parameter', (SELECT count(*) FROM tech WHERE starts_with(m, 'PWR')), 'changed'
)
SELECT * FROM params
UNION ALL
SELECT CASE WHEN set_name = 'COMMODITY' THEN 'FUEL' ELSE set_name END AS name, 'set' AS kind,
       count(DISTINCT CASE WHEN length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0
                           THEN regexp_replace(value, '^\s+|\s+$', '', 'g') END) AS rows, 'base' AS source
FROM base_members GROUP BY 1
