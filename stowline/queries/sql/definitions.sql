-- The terms that several statements share. DuckDB evaluates only those that a statement uses.
WITH RECURSIVE

-- Events and objects ------------------------------------------------------------------------------

typed_events AS (
    SELECT *,
        CASE WHEN regexp_full_match(tstamp, '[0-9a-fA-F]{1,16}')
            THEN TRY_CAST(TRY_CAST('0x' || tstamp AS UBIGINT) AS BIGINT) END AS time_ns,
        (isfile IS NOT TRUE OR isdir IS TRUE) AS is_folder,
        action IN ('C', 'U') AS live
    FROM store_events
),
valid_events AS (
    SELECT DISTINCT * FROM typed_events WHERE oid IS NOT NULL AND time_ns IS NOT NULL
),
current_events AS (
    SELECT * FROM valid_events
    QUALIFY row_number() OVER (PARTITION BY oid ORDER BY time_ns DESC, event_id DESC) = 1
),
live_objects AS (SELECT * FROM current_events WHERE live),
live_files AS (SELECT * FROM live_objects WHERE NOT is_folder),
live_folders AS MATERIALIZED (SELECT * FROM live_objects WHERE is_folder),
resolving_folders AS MATERIALIZED (
    SELECT * FROM live_folders
    QUALIFY row_number() OVER (PARTITION BY parentoid, name ORDER BY time_ns, oid) = 1
),
local_tree AS (
    SELECT namespace_oid AS start, namespace_oid AS oid, '/' AS folder_path, 0::BIGINT AS depth
    FROM store_targets WHERE target = 'local'
    UNION ALL
    SELECT t.start, f.oid, t.folder_path || f.name || '/', t.depth + 1
    FROM local_tree t JOIN live_folders f ON f.parentoid = t.oid AND f.oid <> t.start
),
local_files AS (
    SELECT f.*, t.folder_path, t.depth FROM live_files f JOIN local_tree t ON f.parentoid = t.oid
),

-- Incremental listing: of all files, with a minimum size that changes, and of the local tree ------

runs AS (
    SELECT schedule, run, cutoff,
        CASE schedule WHEN 'changed' THEN if(run <= 2, 2000, 100) WHEN 'tree' THEN 0 END AS min_size
    FROM unnest(['steady', 'changed', 'tree', 'whole tree']) schedules(schedule), (
        VALUES (1::BIGINT, TIMESTAMPTZ '2024-03-08 00:00:00+00'),
            (2, TIMESTAMPTZ '2024-03-15 00:00:00+00'),
            (3, TIMESTAMPTZ '2024-03-22 00:00:00+00'),
            (4, TIMESTAMPTZ 'infinity')
    ) weeks(run, cutoff)
),
seen_objects AS MATERIALIZED (
    SELECT * FROM runs r JOIN valid_events e ON e.arrived_at < r.cutoff
    QUALIFY live AND row_number() OVER (
        PARTITION BY schedule, run, oid ORDER BY time_ns DESC, event_id DESC) = 1
),
seen_trees AS (
    SELECT schedule, run, namespace_oid AS start, namespace_oid AS parentoid, '/' AS folder_path
    FROM runs, store_targets WHERE schedule LIKE '%tree' AND target = 'local'
    UNION ALL
    SELECT schedule, run, t.start, f.oid, t.folder_path || f.name || '/'
    FROM seen_trees t JOIN seen_objects f USING (schedule, run, parentoid)
    WHERE f.is_folder AND f.oid <> t.start
),
candidates AS MATERIALIZED (
    SELECT * FROM seen_objects LEFT JOIN seen_trees USING (schedule, run, parentoid)
    WHERE NOT is_folder AND (min_size IS NULL OR coalesce(size, 0) >= min_size)
        AND (schedule NOT LIKE '%tree' OR folder_path IS NOT NULL)
        AND (schedule <> 'tree' OR replace(name, '.', '') <> '')
),
states_before AS (
    SELECT schedule, run, 0::BIGINT AS mark_ns, []::VARCHAR[] AS remembered FROM runs WHERE run = 1
    UNION ALL
    SELECT schedule, run + 1,
        if(cleared, 0, coalesce(newest, mark_ns)),
        CASE WHEN cleared THEN [] WHEN newest > mark_ns THEN at_newest
            ELSE list_concat(remembered, at_newest) END
    FROM (
        SELECT *, [f.oid FOR f IN files IF f.time_ns = newest] AS at_newest,
            schedule = 'changed' AND run = 2 AS cleared
        FROM (
            SELECT s.*, max(c.time_ns) AS newest, list({oid: c.oid, time_ns: c.time_ns}) AS files
            FROM states_before s LEFT JOIN candidates c
                ON c.schedule = s.schedule AND c.run = s.run
                AND c.time_ns >= s.mark_ns AND NOT list_contains(s.remembered, c.oid)
            GROUP BY ALL
        )
    )
    WHERE run <= 4
),
listings AS (
    SELECT c.* FROM candidates c JOIN states_before s USING (schedule, run)
    WHERE c.time_ns >= s.mark_ns AND NOT list_contains(s.remembered, c.oid)
),

-- Things to upload and where they go --------------------------------------------------------------

files AS (
    SELECT DISTINCT *,
        if(regexp_full_match(file_size, '[0-9]{1,18}'), file_size, NULL)::BIGINT AS listed_size,
        [s FOR s IN string_split(path, '/') IF s NOT IN ('', '.')] AS path_names
    FROM source_files
),
versions AS (
    SELECT DISTINCT *,
        if(regexp_full_match(length, '[0-9]{1,18}'), length, NULL)::BIGINT AS listed_size,
        if(regexp_full_match(last_modified, '[0-9]{1,18}'), last_modified, NULL)::BIGINT
            AS modified_ms
    FROM bucket_objects
),
latest_versions AS (
    SELECT * FROM versions WHERE lower(is_latest) IS DISTINCT FROM 'false'
    QUALIFY row_number() OVER (
        PARTITION BY bucket, object_key ORDER BY modified_ms DESC NULLS LAST, object_id DESC) = 1
),
items AS (
    SELECT *, coalesce(by_content, by_name, 'application/octet-stream') AS mimetype
    FROM (
        SELECT *,
            CASE WHEN hex(content) LIKE '255044462D%' THEN 'application/pdf'
                WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'image/png'
                WHEN hex(content) LIKE 'FFD8FF%' THEN 'image/jpeg'
                WHEN hex(content) LIKE '504B0304%' THEN 'application/zip'
                WHEN hex(content) LIKE '1F8B%' THEN 'application/gzip' END AS by_content,
            CASE lower(regexp_extract(filename, '\.([a-zA-Z]+)$', 1))
                WHEN 'txt' THEN 'text/plain' WHEN 'csv' THEN 'text/csv'
                WHEN 'json' THEN 'application/json' WHEN 'xml' THEN 'application/xml'
                WHEN 'pdf' THEN 'application/pdf' WHEN 'png' THEN 'image/png'
                WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
                WHEN 'zip' THEN 'application/zip' WHEN 'gz' THEN 'application/gzip' END AS by_name
        FROM (
            SELECT true AS is_file, origin, file_id AS id, user_dn, path_names, filename,
                listed_size, content
            FROM files
            UNION ALL
            SELECT false, NULL, object_id, user_dn,
                [s FOR s IN string_split(object_key, '/')[:-2] IF s NOT IN ('', '.')],
                string_split(object_key, '/')[-1], listed_size, content
            FROM latest_versions WHERE NOT ends_with(object_key, '/')
        )
    )
),
targets AS (
    SELECT *, regexp_replace(root_url, '/$', '') AS root,
        [s FOR s IN string_split(coalesce(folder_prefix, ''), '/') IF s NOT IN ('', '.')]
            AS prefix_names
    FROM store_targets
),
user_folders AS (
    SELECT user_dn, target, [e.value FOR e IN profile IF e.key = user_field][-1][1] AS user_folder
    FROM store_users, targets
),
destinations AS (
    SELECT i.*, t.target, t.namespace_oid, u.user_folder,
        CASE WHEN u.user_folder IS NOT NULL AND i.path_names IS NOT NULL
            THEN [u.user_folder] || t.prefix_names || i.path_names END AS folder_names,
        CASE WHEN content IS NULL THEN 'no_content' WHEN path_names IS NULL THEN 'no_path'
            WHEN user_folder IS NULL THEN 'no_user' WHEN filename IS NULL THEN 'no_name'
            ELSE 'uploaded' END AS outcome
    FROM items i JOIN targets t ON t.target IN ('local', 'remote')
    LEFT JOIN user_folders u ON u.user_dn = i.user_dn AND u.target = t.target
),
local_destinations AS (
    SELECT * FROM destinations WHERE is_file AND target = 'local' AND folder_names IS NOT NULL
),
walks AS (
    SELECT DISTINCT target, folder_names, 0::BIGINT AS depth, namespace_oid AS oid
    FROM destinations WHERE folder_names IS NOT NULL
    UNION ALL
    SELECT w.target, w.folder_names, w.depth + 1, f.oid
    FROM walks w JOIN resolving_folders f
        ON f.parentoid = w.oid AND f.name = w.folder_names[w.depth + 1]
),
needed_folders AS (
    SELECT DISTINCT target, folder_names[1] AS user_folder,
        array_to_string([''] || folder_names[2:depth], '/') AS sub_path, depth,
        w.oid AS existing_oid
    FROM (
        SELECT target, folder_names, unnest(range(1, len(folder_names) + 1)) AS depth
        FROM destinations WHERE is_file AND folder_names IS NOT NULL
    ) LEFT JOIN walks w USING (target, folder_names, depth)
),
stored_items AS (
    SELECT d.is_file, d.id, d.target,
        '/' || array_to_string(d.folder_names || [d.filename], '/') AS store_path,
        w.oid AS existing_parentoid, coalesce(d.listed_size, 0) AS size,
        sha256(d.content) AS sha256, d.mimetype
    FROM destinations d LEFT JOIN walks w
        ON w.target = d.target AND w.folder_names = d.folder_names AND w.depth = len(d.folder_names)
    WHERE d.outcome = 'uploaded'
),
uploads AS (
    SELECT d.* EXCLUDE (mimetype), s.* EXCLUDE (is_file, id, target)
    FROM destinations d LEFT JOIN stored_items s USING (is_file, id, target)
),

-- Rights and the conversion service ---------------------------------------------------------------

modes AS (
    SELECT *, coalesce(length(file_permissions) = 9
        OR (length(file_permissions) = 10 AND file_permissions[1] IN ('-', 'd', 's')), false)
            AS valid
    FROM files
),
grants AS (
    SELECT file_id, triple, coalesce(nullif(m.principal, ''), name) AS principal
    FROM (
        SELECT file_id, substr(right(file_permissions, 9), 3 * i - 2, 3) AS triple,
            regexp_replace([file_owner, file_group, 'group/_everyone'][i],
                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name
        FROM modes, unnest([1, 2, 3]) places(i) WHERE valid
    ) LEFT JOIN principal_map m USING (name)
    WHERE name <> '' AND regexp_full_match(triple, '[r-][w-][x-]')
),
permitted_files AS (
    SELECT m.*,
        if(valid, coalesce(list_sort(list_distinct(g.readers)), []), NULL) AS readers,
        if(valid, coalesce(list_sort(list_distinct(g.writers)), []), NULL) AS writers
    FROM modes m LEFT JOIN (
        SELECT file_id, list(principal) FILTER (triple[1] = 'r') AS readers,
            list(principal) FILTER (triple[2] = 'w') AS writers
        FROM grants GROUP BY file_id
    ) g USING (file_id)
),
replies AS (
    SELECT *, TRY_CAST(body AS JSON) AS document,
        CASE WHEN (status_code BETWEEN 200 AND 299) IS NOT TRUE THEN 'bad_status'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
            WHEN json_type(document, '$.lisp') IS DISTINCT FROM 'VARCHAR' THEN 'no_lisp'
            ELSE 'ok' END AS outcome,
        if(outcome = 'ok', document ->> '$.lisp', NULL) AS lisp,
        if(outcome = 'ok' AND json_type(document, '$.objectpolicy.label') = 'VARCHAR',
            document ->> '$.objectpolicy.label', NULL) AS policy_label,
        if(outcome = 'ok' AND json_type(document, '$.security.label') = 'VARCHAR',
            document ->> '$.security.label', NULL) AS security_label
    FROM policy_replies
),
latest_replies AS (
    SELECT *, json_normalize(TRY_CAST(acm AS JSON)) AS marking,
        [
            CASE WHEN json_type(allowed) = 'ARRAY'
                AND len([t FOR t IN json_type(allowed, '$[*]') IF t <> 'VARCHAR']) = 0
                THEN list_sort(list_distinct(json_extract_string(allowed, '$[*]'))) END
            FOR allowed IN json_extract(TRY_CAST(permission AS JSON),
                ['$.create.allow', '$.read.allow', '$.update.allow', '$.delete.allow'])
        ] AS allow_lists
    FROM replies
    QUALIFY row_number() OVER (
        PARTITION BY marking, allow_lists ORDER BY replied_at DESC, reply_id DESC) = 1
),
file_policies AS (
    SELECT f.file_id, f.readers, f.writers, r.reply_id, r.lisp, r.policy_label, r.security_label,
        CASE WHEN NOT f.valid THEN 'bad_permissions'
            WHEN json_type(TRY_CAST(f.acm AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_acm'
            WHEN r.reply_id IS NULL THEN 'no_reply'
            WHEN r.outcome <> 'ok' THEN 'bad_reply' ELSE 'ok' END AS outcome
    FROM permitted_files f LEFT JOIN latest_replies r
        ON f.valid AND json_type(r.marking) = 'OBJECT'
        AND r.marking = json_normalize(TRY_CAST(f.acm AS JSON))
        AND r.allow_lists = [f.writers, f.readers, f.writers, f.writers]
),

-- Policies ----------------------------------------------------------------------------------------

raw_nodes AS (
    SELECT objectpolicy, [0::BIGINT] AS place, document -> '$.requirements' AS node
    FROM (SELECT DISTINCT objectpolicy, TRY_CAST(objectpolicy AS JSON) AS document
        FROM store_events)
    WHERE json_type(document, '$.label') = 'VARCHAR'
    UNION ALL
    SELECT objectpolicy, place || [unnest(range(len(arguments)))], unnest(arguments)
    FROM (SELECT *, node -> '$.a[*]' AS arguments FROM raw_nodes)
),
nodes AS MATERIALIZED (
    SELECT sha256(objectpolicy) AS policy_hash, place, node ->> '$.f' AS f, node ->> '$.v' AS v,
        if(json_type(node, '$.a') = 'ARRAY', json_array_length(node, '$.a'), NULL)::BIGINT
            AS arguments
    FROM raw_nodes
    QUALIFY bool_and(
        json_type(node) IS NOT DISTINCT FROM 'OBJECT'
        AND coalesce(json_type(node, '$.f'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(node, '$.v'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(node, '$.a'), 'NULL') IN ('NULL', 'ARRAY')
    ) OVER (PARTITION BY objectpolicy)
),
identities AS (
    SELECT n.policy_hash, n.place, n.place AS found_at, a.v AS identity
    FROM nodes n JOIN nodes a ON a.policy_hash = n.policy_hash AND a.place = n.place || [1]
    WHERE n.f = 'contains' AND a.v IS NOT NULL
    UNION ALL
    SELECT i.policy_hash, p.place, i.found_at, i.identity
    FROM identities i JOIN nodes p ON p.policy_hash = i.policy_hash AND p.place = i.place[:-2]
    WHERE p.f <> 'contains'
),
full_grants AS (
    SELECT n.policy_hash, n.place
    FROM nodes n LEFT JOIN nodes a ON a.policy_hash = n.policy_hash AND a.place[:-2] = n.place
        AND a.f IS NULL AND a.arguments IS NULL AND a.v IN ('C', 'R', 'U', 'D', 'X', 'P')
    WHERE n.v IS NULL
    GROUP BY n.policy_hash, n.place, n.f, n.arguments
    HAVING (n.f = 'yield-all' AND n.arguments IS NULL)
        OR (n.f = 'yield' AND n.arguments = 6 AND count(DISTINCT a.v) = 6)
),
owned_events AS (
    SELECT e.*, w.owner, sha256(e.objectpolicy) IN (SELECT policy_hash FROM nodes) AS well_formed,
        if(e.security.foreground IS NULL OR e.security.background IS NULL, NULL, e.security.label)
            AS label
    FROM valid_events e LEFT JOIN (
        SELECT g.policy_hash, first(i.identity ORDER BY g.place, i.found_at) AS owner
        FROM full_grants g JOIN identities i
            ON i.policy_hash = g.policy_hash AND i.place = g.place[:-2] || [g.place[-1] - 1]
        GROUP BY g.policy_hash
    ) w ON w.policy_hash = sha256(e.objectpolicy)
),
owned_objects AS (SELECT * FROM owned_events SEMI JOIN live_objects USING (event_id)),
event_attributes AS (
    SELECT event_id, owner AS file_owner, size::VARCHAR AS file_size, tstamp AS creation_time,
        tstamp AS last_modified_time, mimetype AS mime_type,
        t.root || '/stream/' || oid AS file_url, parentoid,
        json(TRY_CAST(e.objectpolicy AS JSON))::VARCHAR AS objectpolicy, e.originalobjectpolicy,
        if(label IS NULL, NULL, to_json(e.security))::VARCHAR AS security,
        json(TRY_CAST(e.custom AS JSON))::VARCHAR AS custom, sha256plain AS sha256
    FROM owned_events e JOIN targets t ON t.target = 'local'
),

-- Work units and send attempts --------------------------------------------------------------------

attribute_values AS (
    SELECT uuid, e.key, e.value
    FROM (
        SELECT uuid, unnest(attributes) AS e, generate_subscripts(attributes, 1) AS place
        FROM flow_records
    )
    QUALIFY row_number() OVER (PARTITION BY uuid, e.key ORDER BY place DESC) = 1
        AND e.key IS NOT NULL AND e.value IS NOT NULL
),
units AS (
    SELECT r.*, m.a
    FROM (SELECT DISTINCT * EXCLUDE (attributes) FROM flow_records) r LEFT JOIN (
        SELECT uuid, map_from_entries(list((key, value))) AS a FROM attribute_values GROUP BY uuid
    ) m USING (uuid)
),
checked_units AS (
    SELECT *, TRY_CAST(a['store.security'] AS JSON) AS security, [e FOR e IN [
        if(json_valid(a['store.objectpolicy']), NULL, 'objectpolicy'),
        if(regexp_full_match(a['store.parentoid'], '[a-zA-Z0-9]{16}'), NULL, 'parentoid'),
        if(a['filename'] IS NULL, 'filename', NULL),
        if(a['mime.type'] IS NULL, 'mimetype', NULL),
        if(a['store.security'] <> ''
            AND json_type(security, ['$.label', '$.foreground', '$.background'])
                IS DISTINCT FROM ['VARCHAR', 'VARCHAR', 'VARCHAR'], 'security', NULL),
        if(a['store.custom'] <> '' AND NOT json_valid(a['store.custom']), 'custom', NULL)
    ] IF e IS NOT NULL] AS errors
    FROM units
),
report_lines AS (
    SELECT uuid, nullif(target, '') AS target, route,
        replace(folder || if(ends_with(folder, '/'), '', '/'), '//', '/')
            || regexp_replace(a['filename'], '^/', '') AS file,
        nullif(a['file.size'], '') AS size,
        if(a['split.part'] = '', '-1', a['split.part']) AS splitpart,
        CASE WHEN a['split.part'] = '' THEN file
            WHEN a['split.part'] <> '' THEN nullif(a['split.originalfilename'], '')
            END AS originalfilename
    FROM (
        SELECT *, coalesce(a['baseOutputDirectory'], '') AS base,
            coalesce(a['absolute.path'],
                base || if(ends_with(base, '/'), '', '/') || coalesce(a['path'], '')) AS folder
        FROM units WHERE a['filename'] IS NOT NULL
    )
),
tries AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS succeeded,
        epoch_us(logged_at) - epoch_us(attempted_at) <= 3600000000 AS logged_in_time
    FROM send_attempts
),
retry_results AS (
    SELECT file_id, target,
        CASE WHEN succeeded THEN 'success' WHEN turn = 3 THEN 'failure' ELSE 'pending' END
            AS outcome,
        turn - 1 AS retries, attempt_id AS last_attempt_id, status_code, error,
        total - turn AS ignored
    FROM (
        SELECT *, count(*) OVER (PARTITION BY file_id, target) AS total,
            row_number() OVER (PARTITION BY file_id, target ORDER BY attempted_at, attempt_id)
                AS turn
        FROM tries
    )
    WHERE succeeded OR turn IN (3, total)
    QUALIFY row_number() OVER (PARTITION BY file_id, target ORDER BY turn) = 1
),

-- Pieces ------------------------------------------------------------------------------------------

size_settings AS (
    SELECT target, setting, size_text,
        CASE WHEN plain THEN TRY_CAST(size_text AS BIGINT)
            WHEN digits = '' OR split_unit IS NULL THEN 0
            ELSE TRY_CAST(amount * split_unit AS BIGINT) END AS split_bytes,
        CASE WHEN plain THEN TRY_CAST(size_text AS BIGINT)
            WHEN digits = '' OR join_unit IS NULL THEN -1
            ELSE TRY_CAST(amount * join_unit AS BIGINT) END AS join_bytes
    FROM (
        SELECT *, regexp_full_match(size_text, '[+-]?[0-9]+') AS plain,
            regexp_extract(size_text, '[0-9]+') AS digits,
            TRY_CAST(digits AS BIGINT)::HUGEINT AS amount,
            [u FOR u IN map_entries(MAP {
                'KB': 1e3, 'MB': 1e6, 'GB': 1e9, 'TB': 1e12, 'PB': 1e15, 'EB': 1e18, 'B': 1,
                'K': 2 ^ 10, 'M': 2 ^ 20, 'G': 2 ^ 30, 'T': 2 ^ 40, 'P': 2 ^ 50, 'E': 2 ^ 60
            }) IF contains(size_text, u.key)] AS found,
            found[1].value::BIGINT AS split_unit,
            [u.value FOR u IN found IF u.key <> 'B'][1]::BIGINT AS join_unit
        FROM (
            SELECT target, unnest(['piece_size', 'max_size']) AS setting,
                unnest([piece_size, max_size]) AS size_text
            FROM store_targets
        )
    )
),
piece_names AS (
    SELECT i + 1 AS piece,
        'filepart_' || chr((97 + i // 676)::INT) || chr((97 + i // 26 % 26)::INT)
            || chr((97 + i % 26)::INT) AS piece_name
    FROM range(26 * 26 * 26) numbers(i)
),
kept_files AS (
    SELECT *,
        [s FOR s IN string_split(base_dir || '/' || path, '/') IF s NOT IN ('', '.')] AS names,
        CASE WHEN names[:3] <> ['srv', 'flow', 'temp'] OR list_contains(names, '..') THEN 'outside'
            WHEN coalesce(splitpart, '') = '' THEN 'not_a_piece'
            WHEN loaded IS NOT TRUE THEN 'waiting' ELSE 'remove' END AS decision
    FROM staged_files
    QUALIFY row_number() OVER (
        PARTITION BY base_dir, path, filename ORDER BY arrived_at, entry_id) = 1
),
-- Each set is seen with all its pieces (0 hours), and with those that came within 1 and 24 hours.
pieces AS (
    SELECT *, max(if(filename = 'filepart_zzz' AND totalparts BETWEEN 2 AND 17575,
        totalparts::BIGINT - 1, NULL)) OVER (PARTITION BY hours, base_dir, path) AS expected
    FROM (
        SELECT *, min(arrived_at) OVER (PARTITION BY base_dir, path) + to_hours(hours) AS deadline
        FROM kept_files JOIN piece_names ON filename = piece_name, unnest([0, 1, 24]) waits(hours)
    )
    WHERE hours = 0 OR arrived_at <= deadline
),
piece_sets AS (
    SELECT hours, base_dir, path, deadline, expected,
        count(*) FILTER (filename <> 'filepart_zzz') AS present,
        expected - count(*) FILTER (piece <= expected) AS missing,
        CASE WHEN expected IS NOT NULL THEN count(*) FILTER (piece <= expected
            AND (content IS NULL OR octet_length(content) <> file_size)) END AS damaged,
        CASE WHEN expected IS NOT NULL
            THEN count(*) FILTER (piece > expected AND filename <> 'filepart_zzz') END AS surplus,
        CASE WHEN present = count(*) THEN 'no_terminator' WHEN expected IS NULL THEN 'bad_total'
            WHEN missing > 0 THEN 'missing' WHEN damaged > 0 THEN 'damaged'
            ELSE 'complete' END AS status
    FROM pieces GROUP BY hours, base_dir, path, deadline, expected
),
joined_files AS (
    SELECT base_dir, path, [s FOR s IN string_split(path, '/') IF s NOT IN ('', '.')] AS path_names,
        count(*) FILTER (piece <= expected) AS pieces,
        unhex(string_agg(hex(content), '' ORDER BY piece) FILTER (piece <= expected)) AS joined,
        max(arrived_at) FILTER (piece <= expected OR filename = 'filepart_zzz') AS completed_at
    FROM pieces JOIN piece_sets USING (hours, base_dir, path, expected)
    WHERE hours = 0 AND status = 'complete' AND len(path_names) > 0
    GROUP BY base_dir, path
)
