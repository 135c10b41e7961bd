SELECT file_id, oid, e.objectpolicy, e.originalobjectpolicy, e.custom, e.sha256plain,
    e.label AS security_label,
    concat_ws(',',
        if(e.is_folder, 'kind', NULL),
        if(e.size <> octet_length(f.content), 'size', NULL),
        if(lower(e.sha256plain) <> sha256(f.content), 'hash', NULL),
        if(json_type(marking, '$.classif') = 'VARCHAR' AND e.label <> (marking ->> '$.classif'),
            'marking', NULL)
    ) AS differences
FROM result_of(lookup_file_properties) JOIN owned_objects e USING (oid)
JOIN (SELECT file_id, content, TRY_CAST(acm AS JSON) AS marking FROM files) f USING (file_id)
