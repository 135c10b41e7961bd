WITH checked AS (
    SELECT *, [s FOR s IN string_split(a['filename'], '/') IF s NOT IN ('', '.')] AS file_names,
        list_concat([s FOR s IN string_split(a['path'], '/') IF s NOT IN ('', '.')], file_names)
            AS names,
        CASE WHEN coalesce(len(file_names), 0) = 0 THEN 'no_name'
            WHEN list_contains(names, '..') THEN 'unsafe'
            WHEN content IS NULL THEN 'no_content' END AS refusal
    FROM units
),
judged AS (
    SELECT *, coalesce(refusal,
        if(row_number() OVER (PARTITION BY refusal, names ORDER BY logged_at, uuid) = 1,
            'saved', 'exists')) AS outcome
    FROM checked
)
SELECT uuid, outcome,
    if(outcome IN ('no_name', 'unsafe'), NULL, '/' || array_to_string(names, '/')) AS saved_path,
    if(outcome = 'saved', octet_length(content), NULL) AS size,
    if(outcome = 'saved', sha256(content), NULL) AS sha256
FROM judged
