WITH versions AS (
    SELECT * FROM (
        SELECT *, false AS is_new
        FROM raw_games SEMI JOIN refetched_games USING (username, archive_year, archive_month)
        UNION ALL SELECT *, true FROM latest_fetches
    )
    WHERE uuid IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY is_new, username, archive_year, archive_month, uuid)
)
SELECT username, archive_year, archive_month, uuid AS game_id,
    CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',',
        if(a.black IS DISTINCT FROM b.black, 'black', NULL),
        if(a.pgn IS DISTINCT FROM b.pgn, 'pgn', NULL),
        if(a.rules IS DISTINCT FROM b.rules, 'rules', NULL),
        if(a.time_class IS DISTINCT FROM b.time_class, 'time_class', NULL),
        if(a.white IS DISTINCT FROM b.white, 'white', NULL)
    ) END AS changed_fields
FROM (SELECT * FROM versions WHERE NOT is_new) AS a
FULL JOIN (SELECT * FROM versions WHERE is_new) AS b
    USING (username, archive_year, archive_month, uuid)
WHERE changed_fields IS DISTINCT FROM ''
