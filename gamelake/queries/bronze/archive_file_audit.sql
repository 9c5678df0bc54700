SELECT path,
    CASE
        WHEN string_split(path, '/')[-1] <> 'games.json' THEN 'ignored'
        WHEN games IS NULL THEN 'unreadable'
        WHEN len(games) = 0 THEN 'empty'
        ELSE 'ok'
    END AS status,
    strlen(body) AS size_bytes,
    len(games) AS game_count,
    if(games IS NULL, NULL, coalesce(ids, 0)) AS distinct_ids
FROM archive_files
LEFT JOIN readable_files USING (path)
LEFT JOIN (SELECT path, count(DISTINCT uuid) AS ids FROM typed__file_objects GROUP BY path) USING (path)
