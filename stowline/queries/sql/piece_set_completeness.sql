SELECT base_dir, path, status, present, expected, missing, damaged, surplus
FROM piece_sets WHERE hours = 0
