SELECT run, oid, event_id, time_ns,
    row_number() OVER (PARTITION BY event_id ORDER BY run) > 1 AS relisted
FROM listings WHERE schedule = 'changed'
