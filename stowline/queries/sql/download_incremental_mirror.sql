SELECT l.*, if(content IS NULL, 'no_content', 'saved') AS outcome, octet_length(content) AS size,
    sha256(content) AS sha256
FROM (
    SELECT oid, min(run) AS first_run, max(run) AS last_run, count(*) AS fetches,
        arg_max(event_id, run) AS event_id, arg_max(parentoid, run) AS parentoid,
        arg_max(name, run) AS name
    FROM listings WHERE schedule = 'steady' GROUP BY oid
) l LEFT JOIN store_blobs USING (oid)
