SELECT bucket, object_key, object_id, etag, listed_size AS file_size, modified_ms,
    ends_with(object_key, '/') AS is_marker, total AS versions
FROM latest_versions
JOIN (SELECT bucket, object_key, count(*) AS total FROM versions GROUP BY ALL)
    USING (bucket, object_key)
