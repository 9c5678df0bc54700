-- The JSON object "game" of each row of $source as columns; a value of the wrong type is null.
WITH members AS (
    SELECT * EXCLUDE (game),
        list_transform(
            json_extract(game, [
                '$.uuid', '$.url', '$.pgn', '$.time_class', '$.rules',
                '$.white.username', '$.white.result', '$.black.username', '$.black.result'
            ]),
            lambda value: if(json_type(value) = 'VARCHAR', value ->> '$', NULL)
        ) AS texts,
        list_transform(
            json_extract(game, ['$.white.rating', '$.black.rating']),
            lambda value: if(json_type(value) LIKE '%BIGINT', try_cast(value AS INT), NULL)
        ) AS ratings
    FROM $source
)
SELECT * EXCLUDE (texts, ratings),
    texts[1] AS uuid, texts[2] AS url, texts[3] AS pgn, texts[4] AS time_class, texts[5] AS rules,
    {username: texts[6], rating: ratings[1], result: texts[7]} AS white,
    {username: texts[8], rating: ratings[2], result: texts[9]} AS black
FROM members
