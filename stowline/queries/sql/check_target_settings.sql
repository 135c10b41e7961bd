WITH checks AS (
    SELECT target, root,
        [coalesce(t <> '' AND NOT json_valid(t), false)
            FOR t IN [custom, user_override.objectpolicy, prefix_override.objectpolicy]]
                AS not_json,
        [coalesce(t <> ''
            AND json_type(TRY_CAST(t AS JSON), ['$.label', '$.foreground', '$.background'])
                IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR'], false)
            FOR t IN [security, user_override.security, prefix_override.security]] AS no_banner,
        concat_ws(',',
            if(root_url = '' OR contains(root_url, ' '), 'root_url', NULL),
            if(json_valid(objectpolicy), NULL, 'objectpolicy'),
            if(no_banner[1], 'security', NULL),
            if(not_json[1], 'custom', NULL),
            if(not_json[2] OR no_banner[2], 'user_override', NULL),
            if(not_json[3] OR no_banner[3], 'prefix_override', NULL)) AS problems
    FROM targets
)
SELECT target, problems = '' AS usable, problems, if(usable, root || '/write', NULL) AS write_url
FROM checks
