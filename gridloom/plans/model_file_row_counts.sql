-- Rows written per model file: current keys per table, distinct trimmed members per set.
SELECT table_name AS name, 'parameter' AS kind, count(*) AS rows
FROM (SELECT DISTINCT table_name, region, technology, fuel, emission, timeslice, TRY_CAST(trunc(TRY_CAST(mode_of_operation AS DOUBLE)) AS INTEGER), TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) FROM base_rows)
GROUP BY 1
UNION ALL
SELECT set_name AS name, 'set' AS kind,
       count(DISTINCT CASE WHEN length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0 THEN regexp_replace(value, '^\s+|\s+$', '', 'g') END) AS rows
FROM base_members GROUP BY 1
