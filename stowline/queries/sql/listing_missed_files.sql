WITH listed AS (SELECT * FROM listings WHERE schedule = 'steady')
SELECT f.oid, f.event_id, f.time_ns, run, s.mark_ns,
    if(f.time_ns < s.mark_ns, 'late', 'remembered') AS reason,
    f.oid IN (SELECT oid FROM listed) AS listed_before
FROM live_files f
JOIN runs r ON r.schedule = 'steady' AND f.arrived_at < r.cutoff
JOIN states_before s USING (schedule, run)
WHERE f.event_id NOT IN (SELECT event_id FROM listed)
QUALIFY row_number() OVER (PARTITION BY f.oid ORDER BY run) = 1
