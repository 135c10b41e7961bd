WITH judged AS (
    SELECT file_id, store_path, sha256, TRY_CAST(acm AS JSON) AS marking,
        marking ->> '$.classif' AS security_label,
        CASE WHEN u.outcome NOT IN ('no_name', 'uploaded') THEN u.outcome
            WHEN NOT valid THEN 'bad_permissions'
            WHEN json_type(marking) IS DISTINCT FROM 'OBJECT' THEN 'bad_acm'
            WHEN security_label IN ('OPEN', 'INTERNAL', 'PARTNERS ONLY', 'RESTRICTED')
                THEN u.outcome
            ELSE 'unknown_marking' END AS outcome,
        [
            array_to_string([' (contains share ' || to_json(p) || ')' FOR p IN principals], '')
            FOR principals IN [writers, readers]
        ] AS tests
    FROM uploads u JOIN permitted_files p ON p.file_id = u.id
    WHERE u.origin = 'disk' AND target = 'local'
)
SELECT file_id, outcome, store_path, sha256,
    format('(if (or{}) (yield C R U D) (if (or{}) (yield R)))', tests[1], tests[2]) AS lisp,
    security_label
FROM judged WHERE outcome = 'uploaded'
UNION ALL BY NAME
SELECT file_id, outcome FROM judged WHERE outcome <> 'uploaded'
