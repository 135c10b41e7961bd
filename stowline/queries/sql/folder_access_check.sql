WITH blocks AS (
    SELECT w.*, if(list_contains(policy, 'C'), '', 'C') || if(list_contains(policy, 'R'), '', 'R')
        AS lacking
    FROM walks w JOIN live_folders USING (oid) WHERE depth > 0 AND lacking <> ''
)
SELECT id AS file_id, count(oid) = 0 AS allowed, count(oid) AS blocking,
    arg_min(oid, depth) AS blocked_oid, min(depth) AS blocked_depth,
    arg_min(lacking, depth) AS missing_rights
FROM local_destinations LEFT JOIN blocks USING (target, folder_names)
GROUP BY id
