WITH fields AS (
    SELECT uuid, username,
        unnest(map_entries(MAP {
            'pgn': pgn, 'time_class': time_class, 'rules': rules, 'end_time': end_time::VARCHAR,
            'white.username': white.username, 'white.rating': white.rating::VARCHAR,
            'white.result': white.result, 'black.username': black.username,
            'black.rating': black.rating::VARCHAR, 'black.result': black.result
        })) AS field
    FROM raw_games
    WHERE uuid IS NOT NULL
)
SELECT uuid AS game_id, field.key AS field_name, count(DISTINCT field) AS value_count,
    count(*) AS copies, count(DISTINCT username) AS owner_count
FROM fields
GROUP BY ALL
HAVING value_count > 1
