SELECT DISTINCT username, archive_year, archive_month,
    CASE
        WHEN month_start < TIMESTAMP '2024-01-01 06:00:00'
            AND username NOT IN (SELECT username FROM tracked_players WHERE all_archives = 'True')
            THEN 'too_old'
        WHEN (username, archive_year, archive_month)
                IN (SELECT (username, archive_year, archive_month) FROM raw_games)
            OR printf('%s/%04d/%02d/games.json', username, archive_year, archive_month)
                IN (SELECT path FROM archive_files)
            THEN 'staged'
        ELSE 'fetch'
    END AS action
FROM archive_key_parse SEMI JOIN tracked_players USING (username)
WHERE month_start IS NOT NULL
