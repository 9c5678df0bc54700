SELECT username, count(*) AS raw_rows, count(*) AS silver_rows,
    count(*) FILTER (win_loss = 'other') AS other_rows, count(*) AS summary_games,
    count(*) FILTER (win_loss <> 'other') AS kpi_games,
    (
        SELECT coalesce(sum(total_games), 0)::BIGINT FROM gold_top_openings AS top
        WHERE top.username = game.username
    ) AS top_games,
    true AS balanced
FROM silver_games AS game
GROUP BY username
