-- Cluster sheets lined up by region, cluster and crop label.
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
y AS (SELECT region, cluster_id, label, max(value) AS yield FROM entries WHERE sheet = 'yield' GROUP BY 1, 2, 3),
ev AS (SELECT region, cluster_id, label, max(value) AS v FROM entries WHERE sheet = 'evapotranspiration' GROUP BY 1, 2, 3),
de AS (SELECT region, cluster_id, label, max(value) AS v FROM entries WHERE sheet = 'deficit' GROUP BY 1, 2, 3),
p AS (SELECT region, cluster_id, max(precipitation) AS precipitation FROM cluster_sheets WHERE sheet = 'precipitation' GROUP BY 1, 2)
SELECT y.region, y.cluster_id, y.label, y.yield, p.precipitation, ev.v AS evapotranspiration, de.v AS deficit
FROM y
LEFT JOIN p ON p.region = y.region AND p.cluster_id = y.cluster_id
LEFT JOIN ev ON ev.region = y.region AND ev.cluster_id = y.cluster_id AND ev.label = y.label
LEFT JOIN de ON de.region = y.region AND de.cluster_id = y.cluster_id AND de.label = y.label
WHERE y.yield IS NOT NULL
