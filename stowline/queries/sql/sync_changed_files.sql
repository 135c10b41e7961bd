WITH latest AS (
    SELECT f.file_id, u.store_path, u.sha256, u.existing_parentoid, u.filename,
        count(*) OVER place AS sightings
    FROM uploads u JOIN files f ON u.is_file AND f.file_id = u.id
    WHERE target = 'local' AND outcome = 'uploaded'
    WINDOW place AS (PARTITION BY u.folder_names, u.filename)
    QUALIFY row_number() OVER (place ORDER BY f.listed_at DESC, f.file_id DESC) = 1
)
SELECT file_id, store_path, sightings, sha256, s.oid AS existing_oid,
    CASE WHEN s.oid IS NULL THEN 'create' WHEN lower(s.sha256plain) = sha256 THEN 'skip'
        ELSE 'update' END AS decision
FROM latest LEFT JOIN live_files s ON s.parentoid = existing_parentoid AND s.name = filename
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY s.time_ns, s.oid) = 1
