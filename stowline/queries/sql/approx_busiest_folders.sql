SELECT parentoid, count(*) AS estimated_rows, (SELECT count(*) FROM store_events) AS total_rows
FROM store_events
GROUP BY parentoid
HAVING count(*) >= 0.0015 * (SELECT count(*) FROM store_events)
