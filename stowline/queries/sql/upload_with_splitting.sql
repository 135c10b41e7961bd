WITH judged AS (
    SELECT u.id AS file_id, u.target, u.store_path, u.content,
        (octet_length(content) + 1023) // 1024 AS parts,
        CASE WHEN u.outcome <> 'uploaded' THEN u.outcome
            WHEN octet_length(content) >= 100000 THEN 'too_large'
            WHEN r.outcome = 'failure' THEN 'send_failed' ELSE 'uploaded' END AS outcome
    FROM uploads u LEFT JOIN retry_results r ON r.file_id = u.id AND r.target = u.target
    WHERE origin = 'disk'
),
stored AS (
    SELECT file_id, target, 0::BIGINT AS piece, outcome, store_path, content
    FROM judged WHERE outcome = 'uploaded' AND parts <= 1
    UNION ALL
    SELECT file_id, target, piece, outcome,
        store_path || '/' || if(piece > parts, 'filepart_zzz', piece_name),
        content[piece * 1024 - 1023:piece * 1024]
    FROM (
        SELECT *, unnest(range(1, parts + 2)) AS piece
        FROM judged WHERE outcome = 'uploaded' AND parts > 1
    ) JOIN piece_names USING (piece)
)
SELECT * EXCLUDE (content), octet_length(content) AS size, sha256(content) AS sha256 FROM stored
UNION ALL BY NAME
SELECT file_id, target, 0 AS piece, outcome FROM judged WHERE outcome <> 'uploaded'
