WITH games AS (
    SELECT *, count(family) OVER (PARTITION BY username, time_class, year, family) AS family_games
    FROM numbered__classified__own_games
    WHERE year IS NOT NULL
)
SELECT username, time_class, year, count(*) AS game_count,
    count(*) FILTER (win_loss = 'win') AS win_count,
    count(*) FILTER (win_loss = 'loss') AS loss_count,
    count(*) FILTER (win_loss = 'draw') AS draw_count,
    arg_min(user_rating, place) FILTER (user_rating >= 1) AS first_rating,
    arg_max(user_rating, place) FILTER (user_rating >= 1) AS last_rating,
    max(user_rating) FILTER (user_rating >= 1) AS peak_rating,
    coalesce(sum(duration) FILTER (duration > 0), 0) / 3600 AS hours_played,
    first(family ORDER BY family_games DESC, family) AS main_family
FROM games
GROUP BY username, time_class, year
