-- National names one node lists under more than one shared code.
WITH f AS (
    SELECT DISTINCT node, kind, code, source
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk)
    WHERE source IS NOT NULL
)
SELECT node, source, count(*) AS codes, list_sort(list_distinct(list(kind || ':' || code))) AS code_list
FROM f GROUP BY node, source HAVING count(*) >= 2
