SELECT id AS file_id, mimetype,
    CASE WHEN by_content IS NOT NULL THEN 'content' WHEN by_name IS NOT NULL THEN 'name'
        ELSE 'default' END AS basis
FROM items WHERE is_file
