WITH RECURSIVE strengths AS (
    SELECT 0 AS step, player, count(*) AS game_count, sum(points) AS points, 1::DOUBLE AS strength
    FROM scored_sides
    GROUP BY player
    UNION ALL
    SELECT own.step + 1, own.player, own.game_count, own.points,
        (own.points + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM scored_sides AS side
    JOIN strengths AS own ON own.player = side.player
    JOIN strengths AS other ON other.player = side.opponent
    WHERE own.step < 20
    GROUP BY own.step, own.player, own.game_count, own.points, own.strength
)
SELECT player, game_count, points, strength FROM strengths WHERE step = 20
