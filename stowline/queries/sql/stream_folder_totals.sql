SELECT parentoid, count(*) AS files, sum(greatest(size, 0))::BIGINT AS total_bytes
FROM live_files GROUP BY parentoid
