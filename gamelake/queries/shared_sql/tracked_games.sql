SELECT * FROM (SELECT * FROM raw_games UNION ALL BY NAME SELECT * FROM typed__staged_objects)
SEMI JOIN tracked_players USING (username)
