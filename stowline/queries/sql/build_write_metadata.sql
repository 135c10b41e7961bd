SELECT uuid, a['store.parentoid'] AS parentoid, a['filename'] AS name, a['mime.type'] AS mimetype,
    if(regexp_full_match(a['file.size'], '[0-9]{1,18}'), a['file.size'], '0')::BIGINT AS size,
    if(a['store.action'] IN ('C', 'R', 'U', 'D', 'P', 'X'), a['store.action'], 'C') AS action,
    nullif(a['store.originalobjectpolicy'], '') AS originalobjectpolicy,
    security ->> '$.label' AS security_label
FROM checked_units WHERE len(errors) = 0
