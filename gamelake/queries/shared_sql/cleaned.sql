-- Every game of $source with its silver columns, all but the opening.
WITH tagged AS (
    SELECT *,
        try_strptime(
            regexp_extract(pgn, '\[Date "(\d{4}\.\d\d\.\d\d)"\]', 1) || ' '
            || regexp_extract(pgn, '\[StartTime "(\d\d:\d\d:\d\d)"\]', 1), '%Y.%m.%d %H:%M:%S'
        ) AS start_tag,
        try_strptime(
            regexp_extract(pgn, '\[EndDate "(\d{4}\.\d\d\.\d\d)"\]', 1) || ' '
            || regexp_extract(pgn, '\[EndTime "(\d\d:\d\d:\d\d)"\]', 1), '%Y.%m.%d %H:%M:%S'
        ) AS end_tag,
        if(white.username = username, 'white', 'black') AS color_played
    FROM $source
)
SELECT * REPLACE (nullif(time_class, '') AS time_class),
    uuid AS game_id,
    if(year(start_tag) >= 1, start_tag, NULL) AS date,
    if(year(end_tag) >= 1, end_tag, NULL) AS ended_at,
    year(date)::INT AS year,
    epoch(ended_at) - epoch(date) AS duration,
    if(color_played = 'white', white.rating, black.rating) AS user_rating,
    if(color_played = 'white', black.rating, white.rating) AS opponent_rating,
    if(color_played = 'white', white.result, black.result) AS victory_method,
    coalesce((SELECT outcome FROM result_codes WHERE code = victory_method), 'other') AS win_loss
FROM tagged
