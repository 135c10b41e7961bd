WITH judged AS (
    SELECT uuid, TRY_CAST(a['acm'] AS JSON) AS acm, TRY_CAST(a['permission'] AS JSON) AS rights,
        CASE WHEN json_type(acm) IS DISTINCT FROM 'OBJECT' THEN 'bad_acm'
            WHEN json_type(rights) IS DISTINCT FROM 'OBJECT' THEN 'bad_permission'
            ELSE 'ok' END AS outcome,
        json_object('acm', acm, 'permissions', rights) AS document
    FROM units
)
SELECT uuid, outcome, document::VARCHAR AS request,
    'https://policy.example/v1/convert/addpermissions' AS request_url,
    min(uuid) OVER equal AS first_uuid, count(*) OVER equal AS sharing
FROM judged WHERE outcome = 'ok'
WINDOW equal AS (PARTITION BY json_normalize(document))
UNION ALL BY NAME
SELECT uuid, outcome FROM judged WHERE outcome <> 'ok'
