-- Land supply and one land-tracking technology per crop combination and land use.
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
combos AS (
    SELECT array_to_string(list_slice(string_split(label, ' '), 1, greatest(len(string_split(label, ' ')) - 2, 0)), ' ')
           || left(string_split(label, ' ')[-1], 1) || left(string_split(label, ' ')[-2], 1) AS item, min(pos) AS pos
    FROM entries WHERE sheet = 'yield' AND value IS NOT NULL GROUP BY 1
),
crop_modes AS (SELECT item, 'crop' AS kind, row_number() OVER (ORDER BY pos, item) AS mode FROM combos),
use_modes AS (
    SELECT item, 'land_use' AS kind, (SELECT count(*) FROM combos) + row_number() OVER (ORDER BY item) AS mode
    FROM (SELECT DISTINCT code AS item FROM land_uses WHERE code IS NOT NULL)
),
modes AS (SELECT item, kind, CAST(mode AS INTEGER) AS mode FROM crop_modes UNION ALL SELECT item, kind, CAST(mode AS INTEGER) FROM use_modes),
items AS (SELECT DISTINCT item FROM modes),
e AS (
    SELECT 'OAR' AS direction, 'MINLNDTOT' AS technology, 'LTOT' AS fuel, 1 AS mode_of_operation, 1.0 AS value
    UNION ALL SELECT 'IAR', 'LND' || item || 'TOT', 'LTOT', 1, 1.0 FROM items
    UNION ALL SELECT 'OAR', 'LND' || item || 'TOT', 'L' || item || 'TOT', 1, 1.0 FROM items
)
SELECT direction, 'GLOBAL' AS region, technology, fuel, CAST(mode_of_operation AS INTEGER) AS mode_of_operation, y.year, CAST(value AS DOUBLE) AS value FROM e CROSS JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(2022, 2051)) y
