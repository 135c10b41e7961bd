SELECT '/' || array_to_string(path_names[:depth], '/') AS prefix, depth, path_names[depth] AS name,
    array_to_string([''] || path_names[:depth - 1], '/') AS parent_prefix,
    count(*) FILTER (depth = len(path_names)) AS files_here, count(*) AS files_below
FROM (SELECT path_names, generate_subscripts(path_names, 1) AS depth FROM files)
GROUP BY ALL
