-- Members that current base rows use although their set doesn't declare them.
WITH cur AS (
    SELECT DISTINCT table_name, region, technology, fuel, emission, timeslice,
           CAST(TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER) AS VARCHAR) AS mode_of_operation,
           CAST(TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS VARCHAR) AS year
    FROM base_rows
),
used AS (
    SELECT table_name, upper(name) AS set_name, member
    FROM (UNPIVOT cur ON region, technology, fuel, emission, timeslice, mode_of_operation, year INTO NAME name VALUE member)
),
declared AS (
    SELECT set_name, CASE WHEN set_name IN ('YEAR', 'MODE_OF_OPERATION')
                          THEN CAST(TRY_CAST(trunc(TRY_CAST(value AS DOUBLE)) AS INTEGER) AS VARCHAR)
                          ELSE regexp_replace(value, '^\s+|\s+$', '', 'g') END AS member
    FROM base_members
)
SELECT table_name, set_name, member, count(*) AS uses
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.set_name = u.set_name AND d.member = u.member)
GROUP BY ALL
