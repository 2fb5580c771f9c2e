-- Land, rain, evaporation, groundwater and runoff of every cluster technology per
-- land-use mode, per year; each value rounded to two significant digits of its
-- shortest decimal form, ties to even, later values computed from rounded ones.
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
combos AS (SELECT array_to_string(list_slice(string_split(label, ' '), 1, greatest(len(string_split(label, ' ')) - 2, 0)), ' ') || left(string_split(label, ' ')[-1], 1) || left(string_split(label, ' ')[-2], 1) AS item, min(pos) AS pos
           FROM entries WHERE sheet = 'yield' AND value IS NOT NULL GROUP BY 1),
crop_modes AS (SELECT item, CAST(row_number() OVER (ORDER BY pos, item) AS INTEGER) AS mode FROM combos),
use_modes AS (
    SELECT u.code, u.evt_share, u.groundwater_share,
           CAST((SELECT count(*) FROM combos) + row_number() OVER (ORDER BY u.code) AS INTEGER) AS mode
    FROM (SELECT DISTINCT code, evt_share, groundwater_share FROM land_uses WHERE code IS NOT NULL) u
),
cl AS (
    SELECT region, cluster_id, max(precipitation) AS precipitation FROM cluster_sheets
    WHERE sheet = 'precipitation' AND precipitation IS NOT NULL GROUP BY 1, 2
),
base AS (
    SELECT cl.region, cl.cluster_id, 'LNDAGR' || cl.region || 'C' || CASE WHEN length(CAST(cl.cluster_id AS VARCHAR)) >= 2 THEN CAST(cl.cluster_id AS VARCHAR) ELSE lpad(CAST(cl.cluster_id AS VARCHAR), 2, '0') END AS technology, cl.precipitation,
           u.code, u.mode, u.evt_share, u.groundwater_share
    FROM cl CROSS JOIN use_modes u
),
raw1 AS (SELECT *, precipitation AS x FROM base),
a_t AS (SELECT *, CAST(abs(x) AS VARCHAR) AS s_ FROM raw1),
a_p AS (SELECT *, regexp_extract(s_, '^([0-9.]+)', 1) AS mant_,
           coalesce(TRY_CAST(regexp_extract(s_, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex_ FROM a_t),
a_q AS (SELECT *, split_part(mant_, '.', 1) AS ip_, split_part(mant_, '.', 1) || split_part(mant_, '.', 2) AS digits_ FROM a_p),
a_r AS (SELECT *, ltrim(digits_, '0') AS sig_, length(ip_) - (length(digits_) - length(ltrim(digits_, '0'))) - 1 + ex_ AS e10_ FROM a_q),
a_w AS (SELECT *, CAST(substr(sig_ || '00', 1, 2) AS BIGINT) AS d_, substr(sig_ || '00', 3) AS rest_ FROM a_r),
rp AS (
    SELECT * EXCLUDE (s_, mant_, ex_, ip_, digits_, sig_, e10_, d_, rest_),
           CASE WHEN x IS NULL THEN NULL WHEN sig_ = '' THEN 0.0 ELSE
           sign(x) * CAST(CAST(d_ + CASE WHEN substr(rest_, 1, 1) > '5'
                                          OR (substr(rest_, 1, 1) = '5' AND (regexp_matches(substr(rest_, 2), '[1-9]') OR d_ % 2 = 1))
                                        THEN 1 ELSE 0 END AS VARCHAR) || 'e' || CAST(e10_ - 1 AS VARCHAR) AS DOUBLE) END AS rx
    FROM a_w
),
raw2 AS (SELECT * EXCLUDE (x, rx), rx AS P, rx * evt_share AS x FROM rp),
b_t AS (SELECT *, CAST(abs(x) AS VARCHAR) AS s_ FROM raw2),
b_p AS (SELECT *, regexp_extract(s_, '^([0-9.]+)', 1) AS mant_,
           coalesce(TRY_CAST(regexp_extract(s_, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex_ FROM b_t),
b_q AS (SELECT *, split_part(mant_, '.', 1) AS ip_, split_part(mant_, '.', 1) || split_part(mant_, '.', 2) AS digits_ FROM b_p),
b_r AS (SELECT *, ltrim(digits_, '0') AS sig_, length(ip_) - (length(digits_) - length(ltrim(digits_, '0'))) - 1 + ex_ AS e10_ FROM b_q),
b_w AS (SELECT *, CAST(substr(sig_ || '00', 1, 2) AS BIGINT) AS d_, substr(sig_ || '00', 3) AS rest_ FROM b_r),
re AS (
    SELECT * EXCLUDE (s_, mant_, ex_, ip_, digits_, sig_, e10_, d_, rest_),
           CASE WHEN x IS NULL THEN NULL WHEN sig_ = '' THEN 0.0 ELSE
           sign(x) * CAST(CAST(d_ + CASE WHEN substr(rest_, 1, 1) > '5'
                                          OR (substr(rest_, 1, 1) = '5' AND (regexp_matches(substr(rest_, 2), '[1-9]') OR d_ % 2 = 1))
                                        THEN 1 ELSE 0 END AS VARCHAR) || 'e' || CAST(e10_ - 1 AS VARCHAR) AS DOUBLE) END AS rx
    FROM b_w
),
raw3 AS (
    SELECT * EXCLUDE (x, rx), rx AS E, 'G' AS var, (P - rx) * groundwater_share AS x FROM re
    UNION ALL
    SELECT * EXCLUDE (x, rx), rx AS E, 'S' AS var, (P - rx) * (1.0 - groundwater_share) AS x FROM re
),
c_t AS (SELECT *, CAST(abs(x) AS VARCHAR) AS s_ FROM raw3),
c_p AS (SELECT *, regexp_extract(s_, '^([0-9.]+)', 1) AS mant_,
           coalesce(TRY_CAST(regexp_extract(s_, 'e([+-]?[0-9]+)$', 1) AS INTEGER), 0) AS ex_ FROM c_t),
c_q AS (SELECT *, split_part(mant_, '.', 1) AS ip_, split_part(mant_, '.', 1) || split_part(mant_, '.', 2) AS digits_ FROM c_p),
c_r AS (SELECT *, ltrim(digits_, '0') AS sig_, length(ip_) - (length(digits_) - length(ltrim(digits_, '0'))) - 1 + ex_ AS e10_ FROM c_q),
c_w AS (SELECT *, CAST(substr(sig_ || '00', 1, 2) AS BIGINT) AS d_, substr(sig_ || '00', 3) AS rest_ FROM c_r),
rg AS (
    SELECT * EXCLUDE (s_, mant_, ex_, ip_, digits_, sig_, e10_, d_, rest_),
           CASE WHEN x IS NULL THEN NULL WHEN sig_ = '' THEN 0.0 ELSE
           sign(x) * CAST(CAST(d_ + CASE WHEN substr(rest_, 1, 1) > '5'
                                          OR (substr(rest_, 1, 1) = '5' AND (regexp_matches(substr(rest_, 2), '[1-9]') OR d_ % 2 = 1))
                                        THEN 1 ELSE 0 END AS VARCHAR) || 'e' || CAST(e10_ - 1 AS VARCHAR) AS DOUBLE) END AS rx
    FROM c_w
),
pe AS (SELECT DISTINCT region, technology, code, mode, P, E FROM rg),
e AS (
    SELECT 'IAR' AS direction, technology, 'L' || code || 'TOT' AS fuel, mode AS mode_of_operation, 1.0 AS value FROM pe
    UNION ALL SELECT 'IAR', technology, 'WTRPRC' || region, mode, P FROM pe
    UNION ALL SELECT 'OAR', technology, 'WTREVT' || region, mode, E FROM pe
    UNION ALL SELECT 'OAR', technology, CASE var WHEN 'G' THEN 'WTRGRC' ELSE 'WTRSUR' END || region, mode, rx FROM rg
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, yr.year,
       CAST(value AS DOUBLE) AS value
FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) yr
