WITH accepted AS (
    SELECT object_id, listed_size, 4294967296 AS step, (listed_size + step - 1) // step AS parts
    FROM versions WHERE listed_size < 1000000000000
)
SELECT object_id, 0::BIGINT AS piece, NULL AS suffix, 0::BIGINT AS range_start,
    listed_size AS range_length, NULL AS total_pieces
FROM accepted WHERE parts <= 1
UNION ALL
SELECT object_id, piece, piece_name, (piece - 1) * step,
    least(step, listed_size - (piece - 1) * step), parts + 1
FROM accepted JOIN piece_names ON piece <= parts WHERE parts > 1
UNION ALL
SELECT object_id, parts + 1, 'filepart_zzz', -1, -1, parts + 1 FROM accepted WHERE parts > 1
