-- Agricultural land technology of every yield-sheet cluster (id padded to two digits).
SELECT DISTINCT region, cluster_id,
       'LNDAGR' || region || 'C' || CASE WHEN length(CAST(cluster_id AS VARCHAR)) >= 2 THEN CAST(cluster_id AS VARCHAR)
                                         ELSE lpad(CAST(cluster_id AS VARCHAR), 2, '0') END AS technology
FROM cluster_sheets WHERE sheet = 'yield'
