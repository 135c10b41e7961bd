SELECT id AS file_id, len(folder_names) AS needed, w.depth AS found, w.oid AS deepest_oid,
    folder_names[w.depth + 1] AS missing_name
FROM local_destinations JOIN walks w USING (target, folder_names)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY w.depth DESC) = 1
