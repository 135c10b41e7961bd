SELECT uuid, key AS header, value, 'attribute' AS source
FROM attribute_values
WHERE regexp_matches(key, '^x-|_DN') AND key NOT IN ('x-origin', 'x-file-owner')
UNION ALL
SELECT uuid, 'x-origin', 'bulk-flow', 'configured' FROM units
UNION ALL
SELECT uuid, 'x-file-owner', coalesce(a['file.owner'], ''), 'configured' FROM units
