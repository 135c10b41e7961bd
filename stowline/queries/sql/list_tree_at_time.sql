WITH RECURSIVE past AS MATERIALIZED (
    SELECT * FROM valid_events WHERE time_ns <= '0x17bcc709021c7b80'::BIGINT
    QUALIFY live AND row_number() OVER (PARTITION BY oid ORDER BY time_ns DESC, event_id DESC) = 1
),
past_tree AS (
    SELECT start, oid, folder_path FROM local_tree WHERE depth = 0
    UNION ALL
    SELECT t.start, f.oid, t.folder_path || f.name || '/'
    FROM past_tree t JOIN past f ON f.parentoid = t.oid AND f.is_folder AND f.oid <> t.start
)
SELECT f.oid, f.name, t.folder_path AS relative_path, f.size, f.time_ns
FROM past_tree t JOIN past f ON f.parentoid = t.oid AND NOT f.is_folder
