SELECT row_id, username, time_class,
    row_number() OVER (player ORDER BY place) AS rn_asc,
    row_number() OVER (player ORDER BY place DESC) AS rn_desc,
    count(*) OVER player AS n_rows,
    if(n_rows >= 20, n_rows - 19, 1) AS target_prev_rn,
    rn_desc <= 20 AS is_last_n
FROM numbered__cleaned__raw_games
WINDOW player AS (PARTITION BY username, time_class)
