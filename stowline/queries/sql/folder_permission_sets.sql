SELECT user_dn, array_to_string([''] || path_names || [''], '/') AS folder, count(*) AS files,
    array_to_string(list_sort(list_distinct(flatten(list(f.readers)))), '|') AS readers,
    array_to_string(list_sort(list_distinct(flatten(list(f.writers)))), '|') AS writers,
    count(*) FILTER (list_contains(f.readers, 'group/_everyone')) AS public_files,
    count(DISTINCT (f.readers, f.writers)) = 1 AS uniform
FROM permitted_files f
WHERE valid AND user_dn IS NOT NULL AND path IS NOT NULL
GROUP BY user_dn, folder
