SELECT file_id, valid, array_to_string(f.readers, '|') AS readers,
    array_to_string(f.writers, '|') AS writers,
    if(valid, to_json({'create': {allow: f.writers}, 'read': {allow: f.readers},
        'update': {allow: f.writers}, 'delete': {allow: f.writers}}), NULL)::VARCHAR AS permission
FROM permitted_files f
