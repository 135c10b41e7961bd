SELECT target, date_trunc('hour', attempted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
    coalesce(sum(bytes_sent) FILTER (succeeded), 0)::BIGINT AS delivered_bytes,
    max(duration_ms) AS slowest_ms, failures / attempts AS failure_rate
FROM tries WHERE logged_in_time
GROUP BY target, hour_start
