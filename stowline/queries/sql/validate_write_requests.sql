SELECT uuid,
    CASE WHEN len(u.errors) = 0 THEN 'ok'
        WHEN list_has_all(['filename', 'mimetype'], u.errors) THEN 'failure'
        ELSE 'fatal' END AS verdict,
    array_to_string(u.errors, ',') AS errors
FROM checked_units u
