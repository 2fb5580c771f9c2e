-- Rain and irrigation inputs, evaporation, groundwater and runoff outputs of every
-- cluster technology per crop mode, per year; every value rounded to two significant
-- digits of its shortest decimal form, ties to even, the balance using rounded inputs.
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
y AS (SELECT region, cluster_id, label, max(value) AS yield FROM entries WHERE sheet = 'yield' GROUP BY 1, 2, 3
      HAVING max(value) IS NOT NULL),
ev AS (SELECT region, cluster_id, label, max(value) AS v FROM entries WHERE sheet = 'evapotranspiration' GROUP BY 1, 2, 3),
de AS (SELECT region, cluster_id, label, max(value) AS v FROM entries WHERE sheet = 'deficit' GROUP BY 1, 2, 3),
pr AS (SELECT region, cluster_id, max(precipitation) AS v FROM cluster_sheets WHERE sheet = 'precipitation' GROUP BY 1, 2),
combos AS (SELECT array_to_string(list_slice(string_split(label, ' '), 1, greatest(len(string_split(label, ' ')) - 2, 0)), ' ') || left(string_split(label, ' ')[-1], 1) || left(string_split(label, ' ')[-2], 1) AS item, min(pos) AS pos
           FROM entries WHERE sheet = 'yield' AND value IS NOT NULL GROUP BY 1),
crop_modes AS (SELECT item, CAST(row_number() OVER (ORDER BY pos, item) AS INTEGER) AS mode FROM combos),
share AS (SELECT first(value) AS s FROM land_settings WHERE kind = 'groundwater_share'),
c AS (
    SELECT y.region, y.cluster_id, y.label, 'LNDAGR' || y.region || 'C' || CASE WHEN length(CAST(y.cluster_id AS VARCHAR)) >= 2 THEN CAST(y.cluster_id AS VARCHAR) ELSE lpad(CAST(y.cluster_id AS VARCHAR), 2, '0') END AS technology,
           string_split(y.label, ' ')[-2] AS irrigation, m.mode, pr.v AS precipitation, ev.v AS evt, de.v AS deficit
    FROM y JOIN crop_modes m ON m.item = array_to_string(list_slice(string_split(y.label, ' '), 1, greatest(len(string_split(y.label, ' ')) - 2, 0)), ' ') || left(string_split(y.label, ' ')[-1], 1) || left(string_split(y.label, ' ')[-2], 1)
    LEFT JOIN pr ON pr.region = y.region AND pr.cluster_id = y.cluster_id
    LEFT JOIN ev ON ev.region = y.region AND ev.cluster_id = y.cluster_id AND ev.label = y.label
    LEFT JOIN de ON de.region = y.region AND de.cluster_id = y.cluster_id AND de.label = y.label
),
raw1 AS (
    SELECT region, cluster_id, label, 'P' AS var, precipitation AS x FROM c
    UNION ALL SELECT region, cluster_id, label, 'D', deficit FROM c
    UNION ALL SELECT region, cluster_id, label, 'E', evt FROM c
),
a_t AS (SELECT *, CAST(abs(x) AS VARCHAR) AS s_ FROM raw1),
a_p AS (SELECT *, regexp_extract(s_, '^([0-9.]+)', 1) AS mant_,
           coalesce(TRY_CAST(regexp_extract(s_, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex_ FROM a_t),
a_q AS (SELECT *, split_part(mant_, '.', 1) AS ip_, split_part(mant_, '.', 1) || split_part(mant_, '.', 2) AS digits_ FROM a_p),
a_r AS (SELECT *, ltrim(digits_, '0') AS sig_, length(ip_) - (length(digits_) - length(ltrim(digits_, '0'))) - 1 + ex_ AS e10_ FROM a_q),
a_w AS (SELECT *, CAST(substr(sig_ || '00', 1, 2) AS BIGINT) AS d_, substr(sig_ || '00', 3) AS rest_ FROM a_r),
r1 AS (
    SELECT * EXCLUDE (s_, mant_, ex_, ip_, digits_, sig_, e10_, d_, rest_),
           CASE WHEN x IS NULL THEN NULL WHEN sig_ = '' THEN 0.0 ELSE
           sign(x) * CAST(CAST(d_ + CASE WHEN substr(rest_, 1, 1) > '5'
                                          OR (substr(rest_, 1, 1) = '5' AND (regexp_matches(substr(rest_, 2), '[1-9]') OR d_ % 2 = 1))
                                        THEN 1 ELSE 0 END AS VARCHAR) || 'e' || CAST(e10_ - 1 AS VARCHAR) AS DOUBLE) END AS rx
    FROM a_w
),
pie AS (
    SELECT c.*, p.rx AS P, d.rx AS D, e.rx AS E FROM c
    JOIN r1 p ON p.var = 'P' AND p.region = c.region AND p.cluster_id = c.cluster_id AND p.label = c.label
    JOIN r1 d ON d.var = 'D' AND d.region = c.region AND d.cluster_id = c.cluster_id AND d.label = c.label
    JOIN r1 e ON e.var = 'E' AND e.region = c.region AND e.cluster_id = c.cluster_id AND e.label = c.label
),
irr AS (
    SELECT *, CASE WHEN I0 < 0.0001 THEN 0.0 ELSE I0 END AS I
    FROM (SELECT *, CASE WHEN irrigation = 'Rain-fed' THEN 0.0 ELSE D END AS I0 FROM pie)
),
raw2 AS (
    SELECT region, cluster_id, label, 'G' AS var, (P + I - E) * share.s AS x FROM irr, share
    WHERE P IS NOT NULL AND I IS NOT NULL AND E IS NOT NULL AND share.s IS NOT NULL
    UNION ALL
    SELECT region, cluster_id, label, 'S', (P + I - E) * (1.0 - share.s) FROM irr, share
    WHERE P IS NOT NULL AND I IS NOT NULL AND E IS NOT NULL AND share.s IS NOT NULL
),
b_t AS (SELECT *, CAST(abs(x) AS VARCHAR) AS s_ FROM raw2),
b_p AS (SELECT *, regexp_extract(s_, '^([0-9.]+)', 1) AS mant_,
           coalesce(TRY_CAST(regexp_extract(s_, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex_ FROM b_t),
b_q AS (SELECT *, split_part(mant_, '.', 1) AS ip_, split_part(mant_, '.', 1) || split_part(mant_, '.', 2) AS digits_ FROM b_p),
b_r AS (SELECT *, ltrim(digits_, '0') AS sig_, length(ip_) - (length(digits_) - length(ltrim(digits_, '0'))) - 1 + ex_ AS e10_ FROM b_q),
b_w AS (SELECT *, CAST(substr(sig_ || '00', 1, 2) AS BIGINT) AS d_, substr(sig_ || '00', 3) AS rest_ FROM b_r),
r2 AS (
    SELECT * EXCLUDE (s_, mant_, ex_, ip_, digits_, sig_, e10_, d_, rest_),
           CASE WHEN x IS NULL THEN NULL WHEN sig_ = '' THEN 0.0 ELSE
           sign(x) * CAST(CAST(d_ + CASE WHEN substr(rest_, 1, 1) > '5'
                                          OR (substr(rest_, 1, 1) = '5' AND (regexp_matches(substr(rest_, 2), '[1-9]') OR d_ % 2 = 1))
                                        THEN 1 ELSE 0 END AS VARCHAR) || 'e' || CAST(e10_ - 1 AS VARCHAR) AS DOUBLE) END AS rx
    FROM b_w
),
e AS (
    SELECT 'IAR' AS direction, technology, 'WTRPRC' || region AS fuel, mode AS mode_of_operation, P AS value FROM irr WHERE P IS NOT NULL
    UNION ALL SELECT 'IAR', technology, 'AGRWAT' || region, mode, I FROM irr WHERE I IS NOT NULL
    UNION ALL SELECT 'OAR', technology, 'WTREVT' || region, mode, E FROM irr WHERE E IS NOT NULL
    UNION ALL
    SELECT 'OAR', i.technology, CASE r2.var WHEN 'G' THEN 'WTRGRC' ELSE 'WTRSUR' END || i.region, i.mode, r2.rx
    FROM irr i JOIN r2 ON r2.region = i.region AND r2.cluster_id = i.cluster_id AND r2.label = i.label
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, yr.year,
       CAST(value AS DOUBLE) AS value
FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) yr
