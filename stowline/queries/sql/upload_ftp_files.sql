SELECT id AS file_id, outcome, store_path, existing_parentoid, size, sha256, mimetype
FROM uploads WHERE origin = 'ftp' AND target = 'local'
