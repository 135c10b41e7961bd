SELECT DISTINCT oid, time_ns, to_timestamp(time_ns // 3600000000000 * 3600) AS event_hour
FROM valid_events
WHERE live AND NOT is_folder AND epoch_us(arrived_at) <= time_ns // 1000 + 3600000000
