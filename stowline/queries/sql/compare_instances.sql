WITH RECURSIVE ways AS (
    SELECT user_dn, target, namespace_oid AS oid, [user_folder] || prefix_names AS names_left
    FROM user_folders JOIN targets USING (target) WHERE target IN ('local', 'remote')
    UNION ALL
    SELECT w.user_dn, w.target, f.oid, w.names_left[2:]
    FROM ways w JOIN resolving_folders f ON f.parentoid = w.oid AND f.name = w.names_left[1]
),
below AS (
    SELECT user_dn, target, oid AS base, oid, '/' AS folder_path FROM ways WHERE len(names_left) = 0
    UNION ALL
    SELECT b.user_dn, b.target, b.base, f.oid, b.folder_path || f.name || '/'
    FROM below b JOIN live_folders f ON f.parentoid = b.oid AND f.oid <> b.base
),
sides AS (
    SELECT user_dn, target, folder_path || f.name AS path, f.oid, lower(f.sha256plain) AS digest
    FROM below b JOIN live_files f ON f.parentoid = b.oid
    QUALIFY row_number() OVER (PARTITION BY user_dn, target, path ORDER BY f.time_ns, f.oid) = 1
)
SELECT user_dn, path, l.oid AS local_oid, r.oid AS remote_oid,
    CASE WHEN r.oid IS NULL THEN 'local_only' WHEN l.oid IS NULL THEN 'remote_only'
        WHEN l.digest = r.digest THEN 'same' WHEN l.digest <> r.digest THEN 'different'
        ELSE 'unknown' END AS state
FROM (FROM sides WHERE target = 'local') l
FULL JOIN (FROM sides WHERE target = 'remote') r USING (user_dn, path)
