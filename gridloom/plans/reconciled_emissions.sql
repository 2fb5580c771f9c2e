-- Every emission of the base set or the spec, once, with where it occurs.
WITH b AS (SELECT DISTINCT regexp_replace(value, '^\s+|\s+$', '', 'g') AS emission FROM base_members
           WHERE set_name = 'EMISSION' AND length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0),
     c AS (SELECT 'CO2' AS emission)
SELECT coalesce(b.emission, c.emission) AS emission, b.emission IS NOT NULL AS in_base, c.emission IS NOT NULL AS configured
FROM b FULL OUTER JOIN c ON b.emission = c.emission
