SELECT f.oid, f.name AS filename, f.folder_path AS path, a.* EXCLUDE (event_id)
FROM local_files f JOIN event_attributes a USING (event_id)
WHERE replace(f.name, '.', '') <> '' AND coalesce(f.size, 0) >= 0
