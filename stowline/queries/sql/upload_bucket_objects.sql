SELECT id AS object_id, target, outcome, store_path, existing_parentoid, size, sha256, mimetype
FROM uploads WHERE NOT is_file
