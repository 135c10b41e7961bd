WITH RECURSIVE inside AS (
    SELECT start, oid AS top, oid AS folder FROM local_tree WHERE depth > 0
    UNION ALL
    SELECT start, top, f.oid
    FROM inside JOIN live_folders f ON f.parentoid = folder AND f.oid <> start
)
SELECT top AS oid, count(f.oid) FILTER (folder = top) AS direct_files, count(f.oid) AS total_files,
    count(DISTINCT folder) - 1 AS total_folders, sum(greatest(f.size, 0))::BIGINT AS total_bytes,
    max(f.time_ns) AS newest_ns
FROM inside LEFT JOIN live_files f ON f.parentoid = folder
GROUP BY top
