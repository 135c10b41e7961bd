SELECT oid, row_number() OVER history AS version, event_id, action, time_ns AS from_ns,
    lead(time_ns) OVER history AS to_ns,
    coalesce(name <> lag(name) OVER history, false) AS renamed,
    coalesce(parentoid <> lag(parentoid) OVER history, false) AS moved,
    coalesce(objectpolicy <> lag(objectpolicy) OVER history, false) AS policy_changed,
    coalesce(lower(sha256plain) <> lower(lag(sha256plain) OVER history), false) AS content_changed
FROM valid_events
WINDOW history AS (PARTITION BY oid ORDER BY time_ns, event_id)
