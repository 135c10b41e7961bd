WITH limits AS (
    SELECT target, coalesce(max(split_bytes) FILTER (setting = 'piece_size'), 0) AS piece_bytes,
        coalesce(max(split_bytes) FILTER (setting = 'max_size'), 0) AS max_bytes
    FROM size_settings GROUP BY target
),
routed AS (
    SELECT target, listed_size,
        (listed_size::HUGEINT + piece_bytes - 1) // greatest(piece_bytes, 1) AS parts,
        CASE WHEN listed_size IS NULL THEN 'bad_length'
            WHEN listed_size >= max_bytes THEN 'too_large'
            WHEN piece_bytes <= 0 THEN 'bad_piece_size' WHEN listed_size <= piece_bytes THEN 'whole'
            WHEN parts >= 17575 THEN 'too_many_pieces' ELSE 'split' END AS route
    FROM versions, limits
)
SELECT target, route, count(*) AS objects,
    sum(coalesce(listed_size, 0))::DECIMAL(38, 0) AS total_bytes,
    sum(CASE route WHEN 'whole' THEN 1 WHEN 'split' THEN parts + 1 ELSE 0 END)::BIGINT AS pieces
FROM routed GROUP BY target, route
