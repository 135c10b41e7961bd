-- Each folder's events are folded in order; the accumulator has the same shape as an event.
WITH folded AS (
    SELECT list_reduce(
        list({mark: time_ns, oids: [oid], ids: [event_id]} ORDER BY arrived_at, event_id),
        lambda seen, e: CASE
            WHEN e.mark < seen.mark OR list_has_any(seen.oids, e.oids) THEN seen
            ELSE {mark: e.mark, oids: if(e.mark = seen.mark, seen.oids || e.oids, e.oids),
                ids: seen.ids || e.ids} END
    ).ids AS emitted
    FROM valid_events WHERE live AND NOT is_folder GROUP BY parentoid
)
SELECT event_id, parentoid, oid, time_ns, position
FROM (SELECT unnest(emitted) AS event_id, generate_subscripts(emitted, 1) AS position FROM folded)
JOIN valid_events USING (event_id)
