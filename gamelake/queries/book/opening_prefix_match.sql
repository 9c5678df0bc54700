SELECT row_id, eco, family, opening, matched_plies FROM classified__raw_games
