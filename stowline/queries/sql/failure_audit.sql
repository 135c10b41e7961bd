SELECT uuid, target, regexp_extract(error, '^[^ ]*') AS error_class,
    regexp_replace(error, '^[^ ]* ?', '') AS error_message, count(key) AS attribute_count,
    coalesce(string_agg(key || '=' || value, E'\n' ORDER BY key), '') AS attribute_dump
FROM units LEFT JOIN attribute_values USING (uuid)
WHERE route = 'failure'
GROUP BY uuid, target, error
