SELECT user_folder, sub_path, depth, existing_oid, existing_oid IS NULL AS created
FROM needed_folders WHERE target = 'local'
