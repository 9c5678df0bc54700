SELECT row_id, username, time_class,
    row_number() OVER span AS game_no,
    count(*) FILTER (win_loss = 'win') OVER span AS win_count_last_n,
    count(*) FILTER (win_loss = 'loss') OVER span AS loss_count_last_n,
    count(*) FILTER (win_loss = 'draw') OVER span AS draw_count_last_n,
    round(win_count_last_n / count(*) OVER span * 100, 2) AS win_pct_last_n,
    user_rating - first_value(user_rating) OVER span AS rating_change_last_n
FROM numbered__cleaned__raw_games
WINDOW span AS (PARTITION BY username, time_class ORDER BY place ROWS 19 PRECEDING)
