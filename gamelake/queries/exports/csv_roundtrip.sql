SELECT row_id, nullif(username, '') AS username, fetched_at, nullif(uuid, '') AS uuid,
    nullif(pgn, '') AS pgn, rated, nullif(time_class, '') AS time_class,
    white.rating AS white_rating, black.rating AS black_rating
FROM raw_games
