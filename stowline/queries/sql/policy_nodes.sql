SELECT policy_hash, array_to_string(place, '.') AS node_path, len(place) - 1 AS depth, f, v,
    arguments, lag(f) OVER siblings AS previous_f, lag(v) OVER siblings AS previous_v
FROM nodes
WINDOW siblings AS (PARTITION BY policy_hash, place[:-2] ORDER BY place[-1])
