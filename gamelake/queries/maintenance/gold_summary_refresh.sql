SELECT username, win_loss, eco, family, opening, time_class,
    count(refetched) AS game_count, 2 * count(refetched) - count(*) AS count_change
FROM (SELECT * FROM silver__current_rows UNION ALL BY NAME SELECT * FROM silver_games)
GROUP BY ALL
HAVING count(refetched) > 0
