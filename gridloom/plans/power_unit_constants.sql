-- CapacityToActivityUnit rebuilt as the power unit constant of every PWR technology.
SELECT DISTINCT 'GLOBAL' AS region, regexp_replace(value, '^\s+|\s+$', '', 'g') AS technology, CAST(31.536 AS DOUBLE) AS value
FROM base_members
WHERE set_name = 'TECHNOLOGY' AND starts_with(regexp_replace(value, '^\s+|\s+$', '', 'g'), 'PWR')
