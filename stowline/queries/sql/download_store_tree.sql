WITH remaining AS (
    SELECT oid, time_ns, piece, piece IS NOT NULL AND folder_path <> '/' AS joined,
        if(joined, folder_path[:-2], folder_path || name) AS path
    FROM local_files LEFT JOIN piece_names ON name = piece_name
    QUALIFY parentoid = first(parentoid) OVER (PARTITION BY path, joined ORDER BY time_ns, oid)
),
parts AS (
    SELECT * FROM remaining LEFT JOIN store_blobs USING (oid)
    QUALIFY row_number() OVER (PARTITION BY path, joined, piece ORDER BY time_ns, oid) = 1
),
outputs AS (
    SELECT path, joined, count(*) AS sources,
        CASE WHEN count(content) < sources THEN 'no_content'
            WHEN joined AND (sources = 1
                OR list(piece ORDER BY piece) <> range(1, sources) || [17576])
                THEN 'incomplete'
            ELSE 'saved' END AS outcome,
        if(outcome = 'saved', unhex(string_agg(hex(content), '' ORDER BY piece)), NULL) AS saved
    FROM parts GROUP BY path, joined
)
SELECT * EXCLUDE (saved), octet_length(saved) AS size, sha256(saved) AS sha256 FROM outputs
