SELECT coalesce(o.owner, '(none)') AS owner, count(*) AS files,
    count(DISTINCT parentoid) AS folders,
    sum(greatest(size, 0))::BIGINT AS total_bytes, max(greatest(size, 0)) AS largest_bytes,
    max(time_ns) AS newest_ns
FROM owned_objects o WHERE NOT is_folder
GROUP BY ALL
