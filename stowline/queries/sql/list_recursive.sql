SELECT oid, parentoid, name, folder_path AS relative_path, depth, size, time_ns FROM local_files
