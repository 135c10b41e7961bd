WITH missing AS (
    SELECT *,
        CASE WHEN depth = 1 THEN 'user' WHEN depth <= len(prefix_names) + 1 THEN 'prefix'
            ELSE 'path' END AS level,
        CASE level WHEN 'user' THEN user_override WHEN 'prefix' THEN prefix_override END AS chosen
    FROM needed_folders JOIN targets USING (target) WHERE existing_oid IS NULL
)
SELECT target, user_folder, sub_path, level,
    coalesce(nullif(chosen.objectpolicy, ''), nullif(objectpolicy, '')) AS objectpolicy,
    coalesce(nullif(chosen.originalobjectpolicy, ''), nullif(originalobjectpolicy, ''))
        AS originalobjectpolicy,
    coalesce(nullif(chosen.security, ''), nullif(security, '')) AS security
FROM missing
