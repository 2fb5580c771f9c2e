-- One row per node, kind, shared code and national source name.
SELECT DISTINCT node, substr(node, 1, 3) AS country, kind, code, source
FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk)
WHERE source IS NOT NULL
