SELECT store_path, count(*) AS writes, sum(octet_length(u.content))::BIGINT AS total_bytes,
    last(u.id ORDER BY listed_at, u.id) AS file_id,
    last(u.sha256 ORDER BY listed_at, u.id) AS sha256
FROM uploads u JOIN files f ON u.is_file AND f.file_id = u.id
WHERE target = 'local' AND outcome = 'uploaded'
GROUP BY store_path
