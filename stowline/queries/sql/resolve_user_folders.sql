SELECT user_dn, target, user_folder AS folder_name, f.oid AS folder_oid,
    CASE WHEN user_folder IS NULL THEN 'no_value' WHEN f.oid IS NULL THEN 'missing'
        ELSE 'found' END AS status
FROM user_folders JOIN targets USING (target)
LEFT JOIN resolving_folders f ON f.parentoid = namespace_oid AND f.name = user_folder
