SELECT base_dir, path, pieces, octet_length(joined) AS size, sha256(joined) AS sha256, completed_at
FROM joined_files
