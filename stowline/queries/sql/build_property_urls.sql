-- The loop of RFC 3986 section 5.2.4, moving text from an input buffer to an output buffer.
WITH RECURSIVE buffers AS (
    SELECT f.file_id, t.root, '' AS done,
        concat_ws('/', '', t.namespace_oid, d.user_folder,
            regexp_replace(nullif(t.folder_prefix, ''), '/$', ''),
            regexp_replace(regexp_replace(f.path, '^/', ''), '/$', ''), f.filename) AS rest
    FROM local_destinations d JOIN files f ON f.file_id = d.id JOIN targets t USING (target)
    WHERE f.filename IS NOT NULL
    UNION ALL
    SELECT file_id, root,
        CASE segment WHEN '/.' THEN done WHEN '/..' THEN regexp_replace(done, '/[^/]*$', '')
            ELSE done || segment END,
        if(rest IN ('/.', '/..'), '/', rest[length(segment) + 1:])
    FROM (SELECT *, regexp_extract(rest, '^/[^/]*') AS segment FROM buffers WHERE rest <> '')
)
SELECT file_id, done AS clean_path, root || '/props' || array_to_string([
    if(regexp_matches(c, '[-a-zA-Z0-9._~/:@!$&''()*+,;=]'), c,
        regexp_replace(hex(encode(c)), '(..)', '%\1', 'g'))
    FOR c IN regexp_extract_all(done, '(?s).')], '') AS props_url
FROM buffers WHERE rest = ''
