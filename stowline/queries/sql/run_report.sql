SELECT (logged_at AT TIME ZONE 'UTC')::DATE AS day, coalesce(u.target, 'none') AS target, route,
    count(*) AS records, count(*) FILTER (a['split.part'] <> '') AS pieces,
    count(DISTINCT a['split.originalfilename']) FILTER (a['split.part'] <> '') AS split_files,
    coalesce(sum(size), 0)::BIGINT AS total_bytes, count(*) - count(size) AS unknown_sizes
FROM (
    SELECT *,
        if(regexp_full_match(a['file.size'], '[0-9]{1,18}'), a['file.size'], NULL)::BIGINT AS size
    FROM units
) u
GROUP BY ALL
