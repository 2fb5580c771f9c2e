-- Yield-sheet values rounded to two significant digits of their shortest decimal
-- form, ties to even (the rule is applied to the digits of the printed value).
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
raw AS (
    SELECT region, cluster_id, label, max(value) AS x FROM entries
    WHERE sheet = 'yield' AND value IS NOT NULL GROUP BY 1, 2, 3
),
t AS (SELECT *, CAST(abs(x) AS VARCHAR) AS s FROM raw),
p AS (
    SELECT *, regexp_extract(s, '^([0-9.]+)', 1) AS mant,
           coalesce(TRY_CAST(regexp_extract(s, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex
    FROM t
),
q AS (SELECT *, split_part(mant, '.', 1) AS ip, split_part(mant, '.', 1) || split_part(mant, '.', 2) AS digits FROM p),
r AS (SELECT *, ltrim(digits, '0') AS sig, length(ip) - (length(digits) - length(ltrim(digits, '0'))) - 1 + ex AS e10 FROM q),
w AS (SELECT *, CAST(substr(sig || '00', 1, 2) AS BIGINT) AS d, substr(sig || '00', 3) AS rest FROM r),
rounded AS (
    SELECT *, CASE WHEN x IS NULL THEN NULL WHEN sig = '' THEN 0.0 ELSE
           sign(x) * CAST(CAST(d + CASE WHEN substr(rest, 1, 1) > '5'
                                          OR (substr(rest, 1, 1) = '5' AND (regexp_matches(substr(rest, 2), '[1-9]') OR d % 2 = 1))
                                        THEN 1 ELSE 0 END AS VARCHAR) || 'e' || CAST(e10 - 1 AS VARCHAR) AS DOUBLE) END AS rx
    FROM w
)
SELECT region, cluster_id, label, x AS value, CAST(rx AS DOUBLE) AS rounded FROM rounded
