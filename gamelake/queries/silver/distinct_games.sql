SELECT game_id, row_id, copies, white_name, black_name, white_rating, black_rating, outcome, date,
    duration, time_class, rules
FROM site_games
