SELECT entry_id, array_to_string([''] || names, '/') AS folder, decision,
    if(decision = 'remove', coalesce(octet_length(content), 0), 0) AS freed_bytes
FROM kept_files
