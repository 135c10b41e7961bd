WITH entries AS (
    SELECT reply_id, place, e.value AS text,
        translate(e.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS header,
        nullif(regexp_replace(e.value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS trimmed
    FROM (
        SELECT reply_id, unnest(headers) AS e, generate_subscripts(headers, 1) AS place
        FROM policy_replies
    )
    WHERE e.key IS NOT NULL AND e.value IS NOT NULL
)
SELECT reply_id, header, count(*) AS entries,
    if(count(*) = 1, min(text), coalesce(string_agg(trimmed, ', ' ORDER BY place), '')) AS value
FROM entries GROUP BY reply_id, header
