SELECT username, min(date) AS session_start, max(ended_at) AS session_end, count(*) AS game_count,
    count(*) FILTER (win_loss = 'win') AS win_count,
    count(*) FILTER (win_loss = 'loss') AS loss_count,
    count(*) FILTER (NOT opens AND previous = 'loss') AS games_after_loss,
    count(*) FILTER (NOT opens AND previous = 'loss' AND win_loss = 'win') AS wins_after_loss
FROM sittings__own_games
GROUP BY username, sitting
