SELECT event_id, path, event_type, CASE WHEN event_type NOT IN ('created', 'modified', 'deleted') THEN 'unknown_type' ELSE 'missing_text' END AS reason FROM file_events WHERE event_type NOT IN ('created', 'modified', 'deleted') OR (event_type IN ('created', 'modified') AND text IS NULL)
