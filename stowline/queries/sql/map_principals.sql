SELECT role, name, coalesce(m.principal <> '', false) AS mapped,
    coalesce(nullif(m.principal, ''), name) AS principal, count(*) AS files,
    sum(coalesce(listed_size, 0))::BIGINT AS total_bytes
FROM (
    SELECT listed_size, unnest(['owner', 'group']) AS role,
        regexp_replace(unnest([file_owner, file_group]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            AS name
    FROM files
) LEFT JOIN principal_map m USING (name)
WHERE name <> ''
GROUP BY role, name, m.principal
