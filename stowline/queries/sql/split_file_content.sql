SELECT file_id, piece, total_pieces,
    if(piece = total_pieces, 'filepart_zzz', n.piece_name) AS piece_name,
    path || filename AS piece_path, coalesce(absolute_path, '') || filename AS original_filename,
    file_owner, octet_length(content[piece * 1024 - 1023:piece * 1024]) AS size,
    sha256(content[piece * 1024 - 1023:piece * 1024]) AS sha256
FROM (
    SELECT *, (octet_length(content) + 1023) // 1024 + 1 AS total_pieces,
        unnest(range(1, total_pieces + 1)) AS piece
    FROM files
    WHERE octet_length(content) BETWEEN 1025 AND 99999 AND path IS NOT NULL AND filename IS NOT NULL
) JOIN piece_names n USING (piece)
