SELECT array_to_string(game.moves, ' ') AS moves, len(game.moves)::INT AS ply_count,
    count(*) AS game_count, list_unique(list(white_name) || list(black_name))::BIGINT AS player_count,
    min(game_id) AS first_game_id, min(date) AS first_date, max(date) AS last_date
FROM moved__site_games AS game
WHERE len(game.moves) >= 20
GROUP BY game.moves
HAVING count(*) > 1
