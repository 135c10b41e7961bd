WITH judged AS (
    SELECT id AS object_id, store_path, content, (listed_size + 1023) // 1024 AS parts,
        CASE WHEN listed_size IS NULL THEN 'bad_length' WHEN listed_size >= 100000 THEN 'too_large'
            WHEN octet_length(content) <> listed_size THEN 'changed' ELSE outcome END AS outcome
    FROM uploads WHERE NOT is_file AND target = 'remote'
),
stored AS (
    SELECT object_id, outcome, 0::BIGINT AS piece, 0::BIGINT AS range_start, store_path, content
    FROM judged WHERE outcome = 'uploaded' AND parts <= 1
    UNION ALL
    SELECT object_id, outcome, piece, if(piece > parts, -1, (piece - 1) * 1024),
        store_path || '/' || if(piece > parts, 'filepart_zzz', piece_name),
        content[piece * 1024 - 1023:piece * 1024]
    FROM (
        SELECT *, unnest(range(1, parts + 2)) AS piece
        FROM judged WHERE outcome = 'uploaded' AND parts > 1
    ) JOIN piece_names USING (piece)
)
SELECT * EXCLUDE (content), octet_length(content) AS size, sha256(content) AS sha256 FROM stored
UNION ALL BY NAME
SELECT object_id, outcome, 0 AS piece FROM judged WHERE outcome <> 'uploaded'
