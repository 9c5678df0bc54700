SELECT * EXCLUDE (scope) FROM kpis__whole__tracked_games
