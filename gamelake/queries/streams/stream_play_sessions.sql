SELECT username, min(date) AS session_start, max(ended_at) AS session_end, count(*) AS row_count,
    count(*) FILTER (win_loss = 'win') AS win_count
FROM sittings__cleaned__raw_games
GROUP BY username, sitting
