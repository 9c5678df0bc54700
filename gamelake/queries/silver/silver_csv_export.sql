SELECT row_number() OVER (PARTITION BY username ORDER BY archive_year, archive_month, row_id) - 1
        AS game_rank,
    nullif(username, '') AS username, nullif(game_id, '') AS game_id, color_played, user_rating,
    opponent_rating, win_loss, nullif(victory_method, '') AS victory_method, date, year, duration,
    time_class, nullif(rules, '') AS rules, nullif(eco, '') AS eco, nullif(family, '') AS family,
    nullif(opening, '') AS opening
FROM silver__raw_games
