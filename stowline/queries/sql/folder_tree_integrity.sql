WITH RECURSIVE namespaces AS (SELECT DISTINCT namespace_oid AS oid FROM targets),
traced AS (
    SELECT oid, 'rooted' AS status, oid AS top_oid, 0::BIGINT AS depth, '/' AS path FROM namespaces
    UNION ALL
    SELECT DISTINCT parentoid, 'orphan', parentoid, 0, NULL FROM live_folders
    WHERE parentoid NOT IN (SELECT oid FROM live_folders UNION ALL SELECT oid FROM namespaces)
    UNION ALL
    SELECT f.oid, t.status, t.top_oid, t.depth + 1, t.path || f.name || '/'
    FROM traced t JOIN live_folders f ON f.parentoid = t.oid
    WHERE f.oid NOT IN (SELECT oid FROM namespaces)
)
SELECT oid, coalesce(status, 'cycle') AS status, top_oid, depth, path
FROM live_folders LEFT JOIN traced USING (oid)
