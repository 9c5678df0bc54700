SELECT path, modified_at, split_part(path, '/', 1) AS username,
    generate_subscripts(games, 1)::INT - 1 AS position, unnest(games) AS game
FROM readable_files
