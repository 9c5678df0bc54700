SELECT username, win_loss, eco, family, opening, time_class, count(*) AS game_count
FROM silver_games
GROUP BY ALL
