WITH turns AS (
    SELECT *, row_number() OVER pair AS turn, bool_or(succeeded) OVER pair AS is_through
    FROM tries
    WINDOW pair AS (PARTITION BY file_id, target ORDER BY attempted_at, attempt_id)
),
failures AS (
    SELECT file_id AS id, target, count(*) AS failures, last(error ORDER BY turn) AS last_error
    FROM turns WHERE turn <= 6 AND NOT is_through GROUP BY ALL
),
sent AS (
    SELECT * REPLACE (coalesce(failures, 0) AS failures)
    FROM uploads LEFT JOIN failures USING (id, target)
    WHERE origin = 'disk' AND outcome = 'uploaded'
)
SELECT id AS file_id, target, if(failures < 6, 'uploaded', 'send_failed') AS outcome,
    least(failures + 1, 6) AS tries, if(failures < 3, 1, 2)::BIGINT AS run, last_error,
    if(failures < 6, store_path, NULL) AS store_path, if(failures < 6, sha256, NULL) AS sha256
FROM sent
UNION ALL BY NAME
SELECT id AS file_id, target, outcome, 0 AS tries
FROM uploads WHERE origin = 'disk' AND outcome <> 'uploaded'
