WITH named AS (
    SELECT DISTINCT n.policy_hash, a.v AS field, b.v AS value
    FROM nodes n
    JOIN nodes a ON a.policy_hash = n.policy_hash AND a.place = n.place || [0]
    JOIN nodes b ON b.policy_hash = n.policy_hash AND b.place = n.place || [1]
    WHERE n.f = 'contains' AND a.v IS NOT NULL AND b.v IS NOT NULL
),
used AS (
    SELECT field, value, count(*) AS objects, count(*) FILTER (NOT is_folder) AS files
    FROM named JOIN live_objects ON policy_hash = sha256(objectpolicy) GROUP BY ALL
)
SELECT *, users = 0 AS unmatched
FROM (
    SELECT *, (
        SELECT count(*) FROM store_users
        WHERE list_contains([e.value FOR e IN profile IF e.key = used.field][-1], used.value)
    ) AS users
    FROM used
)
