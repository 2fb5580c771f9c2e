-- Countries in the crosswalk or the spec but not in both.
WITH a AS (SELECT DISTINCT substr(node, 1, 3) AS country FROM crosswalk),
     b AS (SELECT DISTINCT country FROM spec_countries WHERE country IS NOT NULL)
SELECT country, 'crosswalk_only' AS side FROM a WHERE country NOT IN (SELECT country FROM b)
UNION ALL
SELECT country, 'spec_only' AS side FROM b WHERE country NOT IN (SELECT country FROM a)
