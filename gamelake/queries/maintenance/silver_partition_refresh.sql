SELECT username, time_class, count(*) AS game_count, count(*) FILTER (win_loss = 'win') AS win_count,
    sum(user_rating)::BIGINT AS rating_total, max(date) AS latest_date,
    username IN (SELECT username FROM refetched_games) AS rebuilt
FROM cleaned__current_rows
GROUP BY username, time_class
