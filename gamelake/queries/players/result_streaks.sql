WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY username, time_class ORDER BY place)
        - row_number() OVER (PARTITION BY username, time_class, win_loss ORDER BY place) AS run
    FROM numbered__own_games
    WHERE date IS NOT NULL
),
streaks AS (
    SELECT username, time_class, win_loss, run, count(*) AS games, min(date) AS began,
        max(place) AS last_place
    FROM runs
    GROUP BY ALL
)
SELECT username, time_class,
    max(if(win_loss = 'win', games, 0)) AS longest_win_streak,
    max(if(win_loss = 'loss', games, 0)) AS longest_loss_streak,
    first(began ORDER BY games DESC, began) FILTER (win_loss = 'win') AS win_streak_start,
    arg_max(win_loss, last_place) AS current_result, arg_max(games, last_place) AS current_length
FROM streaks
GROUP BY ALL
