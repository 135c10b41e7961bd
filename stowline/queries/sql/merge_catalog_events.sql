WITH first_load AS (
    SELECT oid, event_id FROM valid_events WHERE arrived_at < TIMESTAMPTZ '2024-03-15 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY time_ns DESC, event_id DESC) = 1
)
SELECT oid, c.event_id, action, parentoid, name, size, time_ns, live,
    CASE WHEN f.event_id IS NULL THEN 'inserted' WHEN f.event_id <> c.event_id THEN 'updated'
        ELSE 'unchanged' END AS change
FROM current_events c LEFT JOIN first_load f USING (oid)
