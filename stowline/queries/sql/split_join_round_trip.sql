SELECT file_id, if(parts <= 1, 1, parts + 1) AS objects, octet_length(content) AS size,
    sha256(content) AS sha256, true AS intact
FROM (SELECT *, (octet_length(content) + 1023) // 1024 AS parts FROM files)
WHERE parts < 17575
