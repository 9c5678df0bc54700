SELECT * FROM (
    SELECT row_id,
        unnest([
            if(uuid IS NULL, 'no_id', NULL),
            if(row_id NOT IN (SELECT row_id FROM own_games), 'repeated', NULL),
            if(white.username = username OR black.username = username, NULL, 'owner_not_found'),
            if(white.rating >= 1 AND black.rating >= 1, NULL, 'bad_rating'),
            if(white.result IS NULL OR black.result IS NULL, 'no_result', NULL),
            if(len(moves) > 0, NULL, 'no_moves'),
            if(date IS NULL, 'no_start', NULL),
            if(duration < 0, 'negative_duration', NULL),
            if(time_class IN ('bullet', 'blitz', 'rapid', 'daily'), NULL, 'unknown_time_class')
        ]) AS fault,
        username
    FROM moved__cleaned__raw_games
)
WHERE fault IS NOT NULL
