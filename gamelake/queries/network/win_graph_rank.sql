WITH RECURSIVE players AS (
    SELECT player, count(*) FILTER (points = 1) AS win_count,
        count(*) FILTER (points = 0) AS loss_count, count(*) OVER () AS n
    FROM scored_sides
    WHERE points <> 0.5
    GROUP BY player
),
ranks AS (
    SELECT 0 AS step, *, 1 / n AS prestige FROM players
    UNION ALL
    SELECT step + 1, player, win_count, loss_count, n,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(loss_count = 0, prestige, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT opponent AS player, sum(prestige / loss_count) AS received
        FROM ranks AS loser JOIN scored_sides USING (player)
        WHERE points = 0
        GROUP BY opponent
    ) USING (player)
    WHERE step < 20
)
SELECT player, win_count, loss_count, prestige FROM ranks WHERE step = 20
