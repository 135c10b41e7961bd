SELECT parentoid, row_number() OVER (PARTITION BY parentoid ORDER BY time_ns, oid) AS position,
    oid, name, time_ns, greatest(count(*) OVER (PARTITION BY parentoid) - 20, 0) AS remaining
FROM live_objects
WHERE time_ns > '0x17bcc709021c7b80'::BIGINT
QUALIFY position <= 20
