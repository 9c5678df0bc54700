SELECT username, opponent, count(*) AS game_count,
    count(*) FILTER (win_loss = 'win') AS win_count,
    count(*) FILTER (win_loss = 'loss') AS loss_count,
    count(*) FILTER (win_loss = 'draw') AS draw_count,
    min(date) AS first_date, max(date) AS last_date, arg_max(win_loss, place) AS last_result,
    row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, opponent) AS rival_rank
FROM numbered__own_games
WHERE opponent IS NOT NULL
GROUP BY username, opponent
