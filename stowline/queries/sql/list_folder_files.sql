SELECT f.oid, f.name, '/' AS relative_path, f.size, f.mimetype, f.time_ns
FROM targets t
JOIN resolving_folders a ON a.parentoid = t.namespace_oid AND a.name = 'intake@ops.example'
JOIN resolving_folders b ON b.parentoid = a.oid AND b.name = 'imports'
JOIN resolving_folders c ON c.parentoid = b.oid AND c.name = 'current'
JOIN resolving_folders d ON d.parentoid = c.oid AND d.name = 'inbox'
JOIN live_files f ON f.parentoid = d.oid
WHERE t.target = 'local'
