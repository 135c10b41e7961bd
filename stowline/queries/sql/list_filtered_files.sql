SELECT oid, parentoid, name, size, time_ns
FROM live_files
WHERE regexp_matches(name, '[^.][.](csv|json)')
    AND time_ns >= 1709856000000000000 AND time_ns < 1711065600000000000
    AND coalesce(size, 0) >= 0 AND coalesce(size, 0) < 2000
