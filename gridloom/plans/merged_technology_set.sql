-- Base technologies by first line, then new transformation technologies by first spec line.
WITH b AS (
    SELECT regexp_replace(value, '^\s+|\s+$', '', 'g') AS member, min(line_no) AS fl FROM base_members
    WHERE set_name = 'TECHNOLOGY' AND length(regexp_replace(value, '^\s+|\s+$', '', 'g')) > 0 GROUP BY 1
),
bp AS (SELECT member, row_number() OVER (ORDER BY fl, member) AS position FROM b),
n AS (
    SELECT technology AS member, arg_min(name, ord) AS name, min(ord) AS o FROM spec_transformations
    WHERE technology IS NOT NULL AND technology NOT IN (SELECT member FROM b) GROUP BY 1
),
k AS (SELECT count(*) AS k FROM b)
SELECT member, position, 'base' AS origin, CAST(NULL AS VARCHAR) AS name FROM bp
UNION ALL
SELECT member, k.k + row_number() OVER (ORDER BY o, member) AS position, 'new' AS origin, name FROM n, k
