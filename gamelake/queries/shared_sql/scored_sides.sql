-- Both sides of each scored game between two different players.
SELECT unnest([white_name, black_name]) AS player, unnest([black_name, white_name]) AS opponent,
    unnest([score, 1 - score]) AS points, time_class, date, rated
FROM site_games
WHERE score IS NOT NULL AND white_name <> black_name
