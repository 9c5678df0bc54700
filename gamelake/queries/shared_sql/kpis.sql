-- The KPIs of the cleaned games in $source, apart for each value of its column "scope".
WITH ranked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY scope, username, time_class
            ORDER BY date DESC NULLS LAST, game_id DESC NULLS LAST, user_rating DESC NULLS LAST,
                win_loss DESC
        ) AS age,
        least(20, count(*) OVER (PARTITION BY scope, username, time_class)) AS last_n
    FROM $source
)
SELECT scope, username, time_class,
    max(user_rating) FILTER (age = 1) AS current_rating,
    current_rating - max(user_rating) FILTER (age = last_n) AS rating_change_last_n,
    count(*) FILTER (win_loss = 'win') AS win_count,
    count(*) FILTER (win_loss = 'loss') AS loss_count,
    count(*) FILTER (win_loss = 'draw') AS draw_count,
    round(win_count / count(*) * 100, 2) AS win_pct,
    count(*) FILTER (win_loss = 'win' AND age <= 20) AS win_count_last_n,
    count(*) FILTER (win_loss = 'loss' AND age <= 20) AS loss_count_last_n,
    count(*) FILTER (win_loss = 'draw' AND age <= 20) AS draw_count_last_n,
    round(win_count_last_n / max(last_n) * 100, 2) AS win_pct_last_n
FROM ranked
GROUP BY scope, username, time_class
