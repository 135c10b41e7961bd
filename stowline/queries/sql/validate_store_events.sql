SELECT event_id, copies,
    CASE WHEN oid IS NULL THEN 'no_oid' WHEN tstamp IS NULL THEN 'no_time'
        WHEN e.time_ns IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
    if(status = 'ok', e.time_ns, NULL) AS time_ns,
    if(status = 'ok', DATE '1970-01-01' + (e.time_ns // 86400000000000)::INT, NULL) AS event_day,
    is_folder, live AS listable
FROM (SELECT *, count(*) AS copies FROM typed_events GROUP BY ALL) e
