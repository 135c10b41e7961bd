WITH judged AS (
    SELECT u.* EXCLUDE (outcome), p.* EXCLUDE (outcome),
        if(u.outcome IN ('no_name', 'uploaded') AND p.outcome <> 'ok', p.outcome, u.outcome)
            AS outcome
    FROM uploads u JOIN file_policies p ON p.file_id = u.id
    WHERE origin = 'disk' AND target = 'local'
)
SELECT file_id, outcome, store_path, size, sha256, array_to_string(readers, '|') AS readers,
    array_to_string(writers, '|') AS writers, reply_id, security_label
FROM judged WHERE outcome = 'uploaded'
UNION ALL BY NAME
SELECT file_id, outcome FROM judged WHERE outcome <> 'uploaded'
