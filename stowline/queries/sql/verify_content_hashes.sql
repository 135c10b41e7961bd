SELECT oid,
    CASE WHEN event_id IS NULL THEN 'unreferenced' WHEN content IS NULL THEN 'no_content'
        WHEN size <> octet_length(content) THEN 'size_mismatch'
        WHEN sha256plain IS NULL THEN 'no_hash'
        WHEN lower(sha256plain) <> sha256(content) THEN 'hash_mismatch' ELSE 'ok' END AS status,
    octet_length(content) AS actual_size, sha256(content) AS actual_sha256
FROM live_files FULL JOIN store_blobs USING (oid)
