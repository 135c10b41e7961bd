SELECT id AS file_id, target, outcome, store_path, existing_parentoid, size, sha256,
    if(outcome = 'uploaded', TRY_CAST(t.security AS JSON) ->> '$.label', NULL) AS security_label
FROM uploads JOIN targets t USING (target)
WHERE origin = 'disk'
