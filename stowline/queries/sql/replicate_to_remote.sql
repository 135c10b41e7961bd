WITH judged AS (
    SELECT c.*, b.content, e.owner, e.label,
        '/' || array_to_string([u.user_folder] || t.prefix_names, '/') || path AS store_path,
        CASE WHEN u.user_folder IS NULL THEN 'no_user' WHEN state = 'same' THEN 'skipped'
            WHEN b.content IS NULL THEN 'no_content'
            WHEN NOT json_valid(e.objectpolicy) THEN 'bad_policy'
            WHEN remote_oid IS NULL THEN 'created' ELSE 'updated' END AS outcome
    FROM result_of(compare_instances) c JOIN owned_objects e ON e.oid = c.local_oid
    LEFT JOIN store_blobs b ON b.oid = c.local_oid
    LEFT JOIN user_folders u ON u.user_dn = c.user_dn AND u.target = 'remote'
    LEFT JOIN targets t ON t.target = u.target
)
SELECT user_dn, path, local_oid, remote_oid, state, outcome, store_path,
    octet_length(content) AS size, sha256(content) AS sha256, owner, label AS security_label
FROM judged WHERE outcome IN ('created', 'updated')
UNION ALL BY NAME
SELECT user_dn, path, local_oid, remote_oid, state, outcome
FROM judged WHERE outcome NOT IN ('created', 'updated')
