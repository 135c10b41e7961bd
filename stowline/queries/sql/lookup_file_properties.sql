WITH RECURSIVE asked AS (
    SELECT id, namespace_oid,
        [s FOR s IN string_split(array_to_string(folder_names || [filename], '/'), '/')
            IF s NOT IN ('', '.')] AS names_left
    FROM local_destinations WHERE filename IS NOT NULL
),
cleaning AS (
    SELECT *, []::VARCHAR[] AS names FROM asked
    UNION ALL
    SELECT id, namespace_oid, names_left[2:],
        if(names_left[1] = '..', names[:-2], names || names_left[:1])
    FROM cleaning WHERE len(names_left) > 0 AND (names_left[1] <> '..' OR len(names) > 0)
),
cleaned AS (SELECT * FROM cleaning WHERE len(names_left) = 0),
ways AS (
    SELECT id, namespace_oid AS folder, names FROM cleaned
    UNION ALL
    SELECT id, f.oid, names[2:]
    FROM ways JOIN resolving_folders f ON f.parentoid = folder AND f.name = names[1]
    WHERE len(names) > 1
),
matches AS (
    SELECT id, o.* FROM ways JOIN live_objects o ON o.parentoid = folder AND [o.name] = names
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY time_ns, oid) = 1
)
SELECT id AS file_id,
    if(c.names IS NULL, NULL, array_to_string([''] || c.names, '/')) AS lookup_path,
    CASE WHEN m.oid IS NOT NULL THEN 200 WHEN a.names_left IS NOT NULL THEN 404 END AS status_code,
    m.oid, m.is_folder, m.size, m.mimetype, m.time_ns
FROM (SELECT id FROM destinations WHERE is_file AND target = 'local')
LEFT JOIN asked a USING (id) LEFT JOIN cleaned c USING (id) LEFT JOIN matches m USING (id)
