WITH RECURSIVE nodes AS (
    SELECT run, oid, parentoid, name, is_folder, NOT is_folder OR row_number() OVER (
        PARTITION BY run, parentoid, name, is_folder ORDER BY time_ns, oid) = 1 AS is_oldest
    FROM seen_objects WHERE schedule = 'steady'
),
entries AS (
    SELECT run, namespace_oid AS start, namespace_oid AS oid, true AS is_folder, '' AS path,
        true AS resolves
    FROM runs, store_targets WHERE schedule = 'steady' AND target = 'local'
    UNION ALL
    SELECT e.run, start, n.oid, n.is_folder, path || '/' || name, resolves AND is_oldest
    FROM entries e JOIN nodes n ON n.run = e.run AND n.parentoid = e.oid
    WHERE e.is_folder AND n.oid <> start
),
states AS (
    SELECT run, oid, event_id, path, resolves
    FROM runs r JOIN valid_events v ON v.arrived_at < r.cutoff LEFT JOIN entries USING (run, oid)
    WHERE schedule = 'steady' AND oid IS DISTINCT FROM start
    QUALIFY row_number() OVER (PARTITION BY run, oid ORDER BY time_ns DESC, event_id DESC) = 1
),
steps AS (
    SELECT run, oid, lag(path) OVER own AS old_path, path AS new_path,
        lag(resolves) OVER own AS old_resolves, resolves AS new_resolves,
        event_id IS NOT DISTINCT FROM lag(event_id) OVER own AS inherited
    FROM states WINDOW own AS (PARTITION BY oid ORDER BY run)
)
SELECT run, oid,
    CASE WHEN old_path IS NULL THEN 'added' WHEN new_path IS NULL THEN 'dropped'
        WHEN old_path <> new_path THEN 'moved' ELSE 'flag' END AS change,
    * EXCLUDE (run, oid)
FROM steps
WHERE old_path IS DISTINCT FROM new_path OR old_resolves <> new_resolves
