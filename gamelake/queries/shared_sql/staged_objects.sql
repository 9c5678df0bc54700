SELECT username, game FROM file_objects
UNION ALL
SELECT username, unnest(games) FROM usable_responses SEMI JOIN ingest_archives USING (response_id)
