SELECT username, time_class,
    row_number() OVER (
        PARTITION BY username, time_class ORDER BY opponent_rating DESC, date NULLS LAST, row_id
    )::INT AS win_rank,
    game_id, date, opponent, opponent_rating, user_rating
FROM own_games
WHERE win_loss = 'win' AND rated AND opponent_rating BETWEEN 1 AND 4000
QUALIFY win_rank <= 3
