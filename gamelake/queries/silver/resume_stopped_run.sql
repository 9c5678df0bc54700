SELECT archive_year, archive_month, count(*) AS game_count,
    count(DISTINCT username) AS player_count, count(opening) AS classified_count,
    if((archive_year, archive_month) < (2024, 1), 1, 2) AS attempt
FROM classified__raw_games
GROUP BY archive_year, archive_month
