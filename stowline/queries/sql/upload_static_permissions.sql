SELECT id AS file_id, outcome, store_path, size, sha256, mimetype, existing_parentoid
FROM uploads WHERE origin = 'disk' AND target = 'local'
