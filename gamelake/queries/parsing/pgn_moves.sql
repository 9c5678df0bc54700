SELECT row_id, moves, len(moves)::INT AS ply_count,
    moves[:(SELECT coalesce(max(max_depth), 1) FROM opening_dictionary)] AS book_moves
FROM moved__raw_games
