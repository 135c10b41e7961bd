WITH accepted AS (
    SELECT id AS file_id, store_path, content, (octet_length(content) + 1023) // 1024 AS parts
    FROM uploads WHERE is_file AND target = 'local' AND outcome = 'uploaded' AND parts < 17575
),
stored AS (
    SELECT file_id, 0::BIGINT AS piece, store_path, content FROM accepted WHERE parts <= 1
    UNION ALL
    SELECT file_id, piece, store_path || '/' || if(piece > parts, 'filepart_zzz', piece_name),
        content[piece * 1024 - 1023:piece * 1024]
    FROM (SELECT *, unnest(range(1, parts + 2)) AS piece FROM accepted WHERE parts > 1)
    JOIN piece_names USING (piece)
)
SELECT * EXCLUDE (content), octet_length(content) AS size, sha256(content) AS sha256 FROM stored
