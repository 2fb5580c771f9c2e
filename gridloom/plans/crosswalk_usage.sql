-- Per crosswalk entry: names listed, names seen in national data, lines they feed.
WITH f AS (
    SELECT DISTINCT node, kind, code, source
    FROM (SELECT node, kind, code, unnest(sources) AS source FROM crosswalk)
    WHERE source IS NOT NULL
),
tc AS (SELECT country, technology AS name, count(*) AS n FROM national_rows WHERE technology IS NOT NULL GROUP BY 1, 2),
fc AS (SELECT country, fuel AS name, count(*) AS n FROM national_rows WHERE fuel IS NOT NULL GROUP BY 1, 2),
u AS (
    SELECT f.node, f.kind, f.code, f.source, CASE WHEN f.kind = 'SpecifiedDemand' THEN fc.n ELSE tc.n END AS n
    FROM f
    LEFT JOIN tc ON tc.country = substr(f.node, 1, 3) AND tc.name = f.source
    LEFT JOIN fc ON fc.country = substr(f.node, 1, 3) AND fc.name = f.source
)
SELECT c.node, c.kind, c.code, count(u.source) AS names_listed, count(u.n) AS names_used,
       CAST(coalesce(sum(u.n), 0) AS BIGINT) AS lines
FROM crosswalk c LEFT JOIN u ON u.node = c.node AND u.kind = c.kind AND u.code = c.code
GROUP BY c.node, c.kind, c.code
