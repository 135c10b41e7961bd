SELECT base_dir, path, deadline, if(status = 'complete', 'no_name', status) AS status, present,
    expected, missing, damaged
FROM piece_sets s
WHERE hours = 24 AND deadline < (SELECT max(arrived_at) FROM staged_files)
    AND (s.status <> 'complete' OR list_has_all(['', '.'], string_split(path, '/')))
