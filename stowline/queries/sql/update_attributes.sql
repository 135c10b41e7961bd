WITH offers AS (
    SELECT uuid, 'file.size' AS attribute, a['s3.length'] AS value, 1 AS priority FROM units
    UNION ALL SELECT uuid, 'target-instance', target, 1 FROM units
    UNION ALL SELECT uuid, key, value, 2 FROM attribute_values
    UNION ALL SELECT uuid, 'retry', '0', 3 FROM units
)
SELECT uuid, attribute, arg_min(o.value, priority) AS value
FROM offers o
WHERE o.value IS NOT NULL AND attribute NOT IN ('file.owner', 'file.group', 'file.permissions')
GROUP BY uuid, attribute
