SELECT base_dir, path,
    (sum(size) OVER (PARTITION BY base_dir, path ORDER BY piece) - size)::BIGINT AS "offset",
    size, sha256(content) AS sha256, true AS intact
FROM (SELECT *, octet_length(content) AS size FROM pieces WHERE hours = 0 AND piece <= expected)
SEMI JOIN joined_files USING (base_dir, path)
