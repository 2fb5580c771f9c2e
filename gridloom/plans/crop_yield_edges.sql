-- Land input and rounded, factor-scaled crop output of every cluster technology per crop mode, per year.
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
y AS (SELECT region, cluster_id, label, max(value) AS yield FROM entries WHERE sheet = 'yield' GROUP BY 1, 2, 3
      HAVING max(value) IS NOT NULL),
combos AS (
    SELECT array_to_string(list_slice(string_split(label, ' '), 1, greatest(len(string_split(label, ' ')) - 2, 0)), ' ')
           || left(string_split(label, ' ')[-1], 1) || left(string_split(label, ' ')[-2], 1) AS item, min(pos) AS pos
    FROM entries WHERE sheet = 'yield' AND value IS NOT NULL GROUP BY 1
),
modes AS (SELECT item, CAST(row_number() OVER (ORDER BY pos, item) AS INTEGER) AS mode FROM combos),
f AS (SELECT key, first(value) AS factor FROM land_settings WHERE kind = 'crop_factor' GROUP BY key),
c AS (
    SELECT y.region, y.cluster_id, y.label, y.yield,
           'LNDAGR' || y.region || 'C' || CASE WHEN length(CAST(y.cluster_id AS VARCHAR)) >= 2 THEN CAST(y.cluster_id AS VARCHAR)
                                               ELSE lpad(CAST(y.cluster_id AS VARCHAR), 2, '0') END AS technology,
           array_to_string(list_slice(string_split(y.label, ' '), 1, greatest(len(string_split(y.label, ' ')) - 2, 0)), ' ') AS crop,
           array_to_string(list_slice(string_split(y.label, ' '), 1, greatest(len(string_split(y.label, ' ')) - 2, 0)), ' ')
           || left(string_split(y.label, ' ')[-1], 1) || left(string_split(y.label, ' ')[-2], 1) AS combo
    FROM y
),
raw AS (
    SELECT c.technology, c.crop, m.mode, c.yield * f.factor AS x
    FROM c JOIN modes m ON m.item = c.combo JOIN f ON f.key = substr(c.label, 1, 3)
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
),
e AS (
    SELECT 'IAR' AS direction, c.technology, 'L' || c.combo || 'TOT' AS fuel, m.mode AS mode_of_operation, 1.0 AS value
    FROM c JOIN modes m ON m.item = c.combo
    UNION ALL
    SELECT 'OAR', technology, 'CRP' || crop, mode, rx FROM rounded
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year,
       CAST(value AS DOUBLE) AS value
FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
