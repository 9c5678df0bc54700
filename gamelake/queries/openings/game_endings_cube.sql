SELECT grouping(time_class, year, victory_method)::INT AS totalled,
    time_class, year, victory_method,
    count(*) AS game_count, count(DISTINCT username) AS player_count,
    avg(duration) FILTER (duration >= 0) AS mean_duration,
    median(duration) FILTER (duration >= 0) AS median_duration
FROM cleaned__raw_games
GROUP BY CUBE (time_class, year, victory_method)
HAVING count(*) > 0
