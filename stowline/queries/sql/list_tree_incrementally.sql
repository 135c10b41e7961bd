SELECT l.run, l.oid, l.name AS filename, l.folder_path AS path, a.* EXCLUDE (event_id)
FROM listings l JOIN event_attributes a USING (event_id)
WHERE l.schedule = 'tree'
