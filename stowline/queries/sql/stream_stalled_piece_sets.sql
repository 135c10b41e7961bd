SELECT base_dir, path, deadline, status, present
FROM piece_sets
WHERE hours = 1 AND status <> 'complete' AND deadline < (SELECT max(arrived_at) FROM staged_files)
