SELECT file_id,
    CASE WHEN at_local IS NOT NULL AND at_remote IS NOT NULL THEN 'both'
        WHEN at_local IS NOT NULL THEN 'local_only' WHEN at_remote IS NOT NULL THEN 'remote_only'
        WHEN local_attempts + remote_attempts > 0 THEN 'failed' ELSE 'never_sent' END AS state,
    local_attempts, remote_attempts, at_remote - at_local AS remote_lag_us
FROM (
    SELECT file_id, count(*) FILTER (target = 'local') AS local_attempts,
        count(*) FILTER (target = 'remote') AS remote_attempts,
        min(epoch_us(attempted_at)) FILTER (succeeded AND target = 'local') AS at_local,
        min(epoch_us(attempted_at)) FILTER (succeeded AND target = 'remote') AS at_remote
    FROM files LEFT JOIN tries USING (file_id) GROUP BY file_id
)
