SELECT path, modified_at, games
FROM (
    SELECT *, if(json_valid(body), body, NULL)::JSON AS doc, json_extract(doc, '$[*]') AS games
    FROM archive_files
)
WHERE string_split(path, '/')[-1] = 'games.json' AND json_type(doc) = 'ARRAY'
    AND len(games) = len(list_filter(games, lambda game: json_type(game) = 'OBJECT'))
