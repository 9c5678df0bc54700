WITH games AS (
    SELECT username, date_trunc('month', date)::DATE AS month,
        min(month) OVER (PARTITION BY username) AS first_month
    FROM own_games
    WHERE date IS NOT NULL
),
cohorts AS (SELECT first_month, count(DISTINCT username) AS size FROM games GROUP BY first_month)
SELECT first_month, date_diff('month', first_month, month)::INT AS months_later,
    count(DISTINCT username) AS player_count, count(*) AS game_count,
    player_count / size AS retention
FROM games JOIN cohorts USING (first_month)
GROUP BY first_month, month, size
