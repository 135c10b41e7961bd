WITH calls AS (
    SELECT call_id, TRY_CAST(body AS JSON) AS document,
        CASE WHEN (status_code BETWEEN 200 AND 299) IS NOT TRUE THEN 'call_failed'
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_body' END AS failure
    FROM listing_replies
),
records AS (
    SELECT *,
        CASE WHEN regexp_full_match(r ->> '$.tstamp', '[0-9a-fA-F]{1,16}')
            THEN TRY_CAST(TRY_CAST('0x' || (r ->> '$.tstamp') AS UBIGINT) AS BIGINT) END AS time_ns,
        time_ns IS NOT NULL
            AND json_type(r, ['$.oid', '$.parentoid', '$.name', '$.action', '$.tstamp'])
                = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
            AND coalesce(json_type(r, '$.objectpolicy'), 'NULL') <> 'NULL'
            AND coalesce(json_type(r, '$.size'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
            AND coalesce(json_type(r, '$.isfile'), 'NULL') IN ('NULL', 'BOOLEAN')
            AND coalesce(json_type(r, '$.isdir'), 'NULL') IN ('NULL', 'BOOLEAN') AS ok
    FROM (
        SELECT call_id, unnest(elements) AS r, generate_subscripts(elements, 1) AS position
        FROM (SELECT call_id, document -> '$[*]' AS elements FROM calls WHERE failure IS NULL)
    )
)
SELECT call_id, position, 'ok' AS status, r ->> '$.oid' AS oid, r ->> '$.parentoid' AS parentoid,
    r ->> '$.name' AS name, r ->> '$.action' AS action, time_ns, (r ->> '$.size')::BIGINT AS size,
    (r ->> '$.isfile')::BOOLEAN IS NOT TRUE OR (r ->> '$.isdir')::BOOLEAN IS TRUE AS is_folder,
    if(json_type(r -> '$.security', ['$.label', '$.foreground', '$.background'])
        = ['VARCHAR', 'VARCHAR', 'VARCHAR'], r ->> '$.security.label', NULL) AS security_label
FROM records WHERE ok
UNION ALL BY NAME
SELECT call_id, position, 'bad_record' AS status FROM records WHERE ok IS NOT TRUE
UNION ALL BY NAME
SELECT call_id, 0 AS position, failure AS status FROM calls WHERE failure IS NOT NULL
