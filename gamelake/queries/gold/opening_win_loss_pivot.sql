SELECT username, time_class, color_played, opening,
    count(*) FILTER (win_loss = 'win') AS win_count,
    count(*) FILTER (win_loss = 'loss') AS loss_count,
    count(*) AS total_games
FROM silver_games
WHERE win_loss IN ('win', 'loss')
GROUP BY ALL
