SELECT '/' || array_to_string(names[:depth + 3], '/') AS folder, depth, count(*) AS removed_files
FROM (SELECT *, unnest(range(1, len(names) - 2)) AS depth
    FROM kept_files WHERE decision <> 'outside')
GROUP BY folder, depth
HAVING bool_and(decision = 'remove')
