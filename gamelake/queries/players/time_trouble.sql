WITH games AS (
    SELECT game.row_id, username, time_class, victory_method, score, base,
        min(clock_tenths) AS lowest, sum(spent_tenths) AS spent, count(*) AS moves
    FROM controlled__own_games AS game
    JOIN move_clocks AS clock ON clock.row_id = game.row_id AND side = color_played
    WHERE base > 0
    GROUP BY ALL
)
SELECT username, time_class,
    CASE WHEN lowest < base / 10 THEN 'severe' WHEN lowest < base / 2 THEN 'some' ELSE 'none' END
        AS pressure,
    count(*) AS game_count, count(*) FILTER (victory_method = 'timeout') AS timeout_count,
    avg(score) AS mean_score, sum(spent) / sum(moves) / 10 AS mean_spent_seconds
FROM games
GROUP BY ALL
