-- The winning raw or refetched row for each player and game id.
SELECT *,
    CASE
        WHEN NOT is_refetch THEN 'kept'
        WHEN bool_and(is_refetch) OVER game THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM (SELECT *, false AS is_refetch FROM raw_games UNION ALL SELECT *, true FROM refetched_games)
WHERE uuid IS NOT NULL
WINDOW game AS (PARTITION BY username, uuid)
QUALIFY row_number() OVER (game ORDER BY is_refetch DESC, fetched_at DESC, row_id DESC) = 1
