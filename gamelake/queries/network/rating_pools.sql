WITH RECURSIVE links AS (
    SELECT unnest([white_name, black_name]) AS player, unnest([black_name, white_name]) AS opponent
    FROM site_games
    WHERE white_name <> black_name
),
reached AS (
    SELECT player, player AS origin FROM links GROUP BY player HAVING player < min(opponent)
    UNION
    SELECT opponent, origin FROM reached JOIN links USING (player) WHERE origin < opponent
),
members AS (SELECT player, min(origin) AS pool FROM reached GROUP BY player)
SELECT player, pool, count(*) OVER (PARTITION BY pool) AS pool_size,
    (sum(count(*)) OVER (PARTITION BY pool) // 2)::BIGINT AS pool_games
FROM members JOIN links USING (player)
GROUP BY player, pool
