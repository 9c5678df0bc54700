SELECT row_id, date, ended_at, year, duration FROM cleaned__raw_games
