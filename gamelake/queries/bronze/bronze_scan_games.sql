SELECT path, position, username,
    row_number() OVER (PARTITION BY username ORDER BY path, position) - 1 AS game_rank,
    uuid, url, pgn, time_class, rules,
    white.username AS white_username, white.rating AS white_rating, white.result AS white_result,
    black.username AS black_username, black.rating AS black_rating, black.result AS black_result
FROM typed__file_objects
