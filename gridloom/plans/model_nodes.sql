-- Model nodes of every spec country: its listed nodes, or {c}XX when it has no list.
SELECT country, node, ord, CAST(min(pos) AS INTEGER) AS position
FROM (SELECT country, ord, unnest(nodes) AS node, generate_subscripts(nodes, 1) AS pos
      FROM spec_countries WHERE nodes IS NOT NULL)
WHERE node IS NOT NULL
GROUP BY country, node, ord
UNION ALL
SELECT country, country || 'XX' AS node, ord, 1 AS position FROM spec_countries WHERE nodes IS NULL
