-- Crop labels split into crop, irrigation and intensity, with their combination code.
WITH entries AS (
    SELECT region, sheet, cluster_id, c.pos AS pos, c.entry['label'] AS label, c.entry['value'] AS value
    FROM (SELECT region, sheet, cluster_id,
                 unnest(list_transform(crops, lambda x, i: {'pos': i, 'entry': x})) AS c
          FROM cluster_sheets)
),
l AS (SELECT DISTINCT label FROM entries WHERE label IS NOT NULL)
SELECT label,
       array_to_string(list_slice(string_split(label, ' '), 1, greatest(len(string_split(label, ' ')) - 2, 0)), ' ') AS crop,
       string_split(label, ' ')[-2] AS irrigation,
       string_split(label, ' ')[-1] AS intensity,
       array_to_string(list_slice(string_split(label, ' '), 1, greatest(len(string_split(label, ' ')) - 2, 0)), ' ')
           || left(string_split(label, ' ')[-1], 1) || left(string_split(label, ' ')[-2], 1) AS combo
FROM l
