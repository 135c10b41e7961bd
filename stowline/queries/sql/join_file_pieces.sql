SELECT base_dir, path, path_names[-1] AS filename,
    array_to_string([''] || path_names[:-2] || [''], '/') AS joined_path, pieces,
    octet_length(joined) AS size, sha256(joined) AS sha256
FROM joined_files
