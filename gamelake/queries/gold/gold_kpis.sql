SELECT * EXCLUDE (scope) FROM kpis__whole__raw_games
