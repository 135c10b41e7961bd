WITH RECURSIVE walk AS (
    SELECT namespace_oid AS start, start AS oid, []::VARCHAR[] AS way, []::VARCHAR[] AS above
    FROM store_targets WHERE target = 'local'
    UNION ALL
    SELECT start, f.oid, way || [f.name, f.oid], above || [f.oid]
    FROM walk w JOIN live_folders f ON f.parentoid = w.oid AND f.oid <> start
),
numbered AS (
    SELECT oid, above, row_number() OVER (ORDER BY way) AS number FROM walk WHERE oid <> start
),
subtrees AS (
    SELECT top AS oid, min(len(above)) AS depth, min(number) AS "first", max(number) AS "last",
        count(f.oid) AS total_files, sum(greatest(f.size, 0))::BIGINT AS total_bytes
    FROM (SELECT *, unnest(above) AS top FROM numbered) n
    LEFT JOIN live_files f ON f.parentoid = n.oid
    GROUP BY top
)
SELECT oid, parentoid, name, s.* EXCLUDE (oid) FROM subtrees s JOIN live_folders USING (oid)
