WITH broken AS (
    SELECT split_part(path, '/', 1) AS username,
        try_cast(split_part(path, '/', 2) AS INT) AS archive_year,
        try_cast(split_part(path, '/', 3) AS INT) AS archive_month
    FROM archive_file_audit
    WHERE status = 'unreadable' AND regexp_full_match(path, '[^/]*/\d{4}/\d\d/games\.json')
),
doubts AS (
    SELECT username, archive_year, archive_month, 'fetched_early' AS reason
    FROM stale_archives WHERE NOT repaired
    UNION ALL
    SELECT username, archive_year, archive_month, 'lacks_games' FROM incomplete_archives
    UNION ALL
    SELECT *, 'unreadable' FROM broken WHERE archive_year > 0 AND archive_month BETWEEN 1 AND 12
)
SELECT username, archive_year, archive_month, string_agg(reason, ',' ORDER BY reason) AS reasons
FROM doubts
WHERE username IN (SELECT username FROM tracked_players)
    AND NOT EXISTS (
        SELECT * FROM refetched_games AS later
        WHERE (later.username, later.archive_year, later.archive_month)
                = (doubts.username, doubts.archive_year, doubts.archive_month)
            AND later.archive_year BETWEEN 1 AND 9999
            AND later.fetched_at
                >= try(make_date(later.archive_year, later.archive_month, 1)) + INTERVAL 1 MONTH
    )
GROUP BY username, archive_year, archive_month
