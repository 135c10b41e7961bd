SELECT s.run - 1 AS run, count(c.oid) AS candidates, count(l.oid) AS listed,
    sum(greatest(l.size, 0))::BIGINT AS listed_bytes, s.mark_ns, len(s.remembered) AS remembered,
    list_min(s.remembered) AS first_oid, list_max(s.remembered) AS last_oid
FROM states_before s
LEFT JOIN candidates c ON c.schedule = s.schedule AND c.run = s.run - 1
LEFT JOIN listings l ON l.schedule = c.schedule AND l.run = c.run AND l.oid = c.oid
WHERE s.schedule = 'steady' AND s.run > 1
GROUP BY s.run, s.mark_ns, s.remembered
