WITH RECURSIVE entered AS (
    SELECT * FROM local_tree WHERE depth = 0
    UNION ALL
    SELECT e.start, f.oid, e.folder_path || f.name || '/', e.depth + 1
    FROM entered e JOIN live_folders f ON f.parentoid = e.oid AND f.oid <> e.start
    WHERE regexp_matches(e.folder_path || f.name || '/', '[a-z]/$')
)
SELECT f.oid, f.name, e.folder_path AS relative_path, e.depth, f.size
FROM entered e JOIN live_files f ON f.parentoid = e.oid
