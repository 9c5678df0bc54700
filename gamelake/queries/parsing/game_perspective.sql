SELECT row_id, username, color_played, user_rating, opponent_rating, victory_method, win_loss
FROM cleaned__raw_games
