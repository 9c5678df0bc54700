SELECT row_id, username, game_id, color_played, user_rating, opponent_rating, win_loss,
    victory_method, date, year, duration, time_class, rules, eco, family, opening, action
FROM silver__merged_rows
