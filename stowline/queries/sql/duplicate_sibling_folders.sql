SELECT oid, parentoid, name, first(oid) OVER (twins ORDER BY time_ns, oid) AS kept_oid,
    count(*) OVER twins AS siblings,
    (SELECT count(*) FROM live_objects o WHERE o.parentoid = f.oid) AS hidden_children
FROM live_folders f
WINDOW twins AS (PARTITION BY parentoid, name)
QUALIFY oid <> kept_oid
