WITH days AS (
    SELECT username, time_class, date::DATE AS day,
        arg_min(user_rating, place) AS open_rating, arg_max(user_rating, place) AS close_rating,
        min(user_rating) AS low_rating, max(user_rating) AS high_rating, count(*) AS game_count
    FROM numbered__own_games
    WHERE date IS NOT NULL AND user_rating >= 1
    GROUP BY ALL
)
SELECT *, close_rating - lag(close_rating) OVER chart AS close_change,
    max(high_rating) OVER chart AS peak_rating, peak_rating - close_rating AS drawdown
FROM days
WINDOW chart AS (PARTITION BY username, time_class ORDER BY day)
