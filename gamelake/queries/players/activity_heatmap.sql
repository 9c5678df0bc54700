SELECT username, weekday, hour, count(*) AS game_count, count(DISTINCT date::DATE) AS active_days,
    avg(score) AS mean_score, count(*) / sum(count(*)) OVER (PARTITION BY username) AS share
FROM (SELECT *, isodow(date)::INT AS weekday, hour(date)::INT AS hour FROM own_games)
WHERE date IS NOT NULL
GROUP BY username, weekday, hour
