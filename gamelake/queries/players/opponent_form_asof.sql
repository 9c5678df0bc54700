SELECT game.row_id, game.username, game.opponent, earlier.row_id AS prior_row_id,
    earlier.user_rating AS prior_rating, earlier.win_loss AS prior_result,
    date_diff('second', earlier.date, game.date) AS seconds_since
FROM own_games AS game
LEFT JOIN numbered__own_games AS earlier
    ON earlier.username = game.opponent AND earlier.time_class = game.time_class
        AND earlier.date < game.date
WHERE game.date IS NOT NULL AND game.time_class IS NOT NULL
    AND game.opponent IN (SELECT username FROM raw_games)
QUALIFY row_number() OVER (PARTITION BY game.row_id ORDER BY earlier.place DESC) = 1
