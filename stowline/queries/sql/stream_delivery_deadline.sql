SELECT f.file_id, f.target, count(attempt_id) AS attempts,
    coalesce(bool_or(succeeded), false) AS on_time,
    min(attempted_at) FILTER (succeeded) AS delivered_at
FROM (SELECT file_id, listed_at, unnest(['local', 'remote']) AS target FROM files) f
LEFT JOIN tries t ON t.file_id = f.file_id AND t.target = f.target AND logged_in_time
    AND epoch_us(attempted_at) - epoch_us(listed_at) BETWEEN 0 AND 3600000000
GROUP BY f.file_id, f.target
