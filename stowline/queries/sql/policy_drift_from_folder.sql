SELECT d.oid, d.owner AS folder_owner, d.label AS folder_label, count(*) AS files,
    count(*) FILTER (f.owner IS DISTINCT FROM d.owner) AS other_owner,
    count(*) FILTER (f.label IS DISTINCT FROM d.label) AS other_label,
    count(*) FILTER (f.owner IS DISTINCT FROM d.owner OR f.label IS DISTINCT
        FROM d.label) AS drifted
FROM owned_objects d JOIN owned_objects f ON f.parentoid = d.oid
WHERE d.is_folder AND NOT f.is_folder
GROUP BY ALL
