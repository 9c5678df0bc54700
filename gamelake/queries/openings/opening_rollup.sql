SELECT username, (3 - grouping(family) - grouping(eco) - grouping(opening))::INT AS level,
    family, eco, opening, count(*) AS game_count,
    count(*) FILTER (win_loss = 'win') AS win_count,
    count(*) FILTER (win_loss = 'loss') AS loss_count,
    count(*) FILTER (win_loss = 'draw') AS draw_count,
    round(win_count / game_count * 100, 2) AS win_pct
FROM silver_games
GROUP BY username, ROLLUP (family, eco, opening)
