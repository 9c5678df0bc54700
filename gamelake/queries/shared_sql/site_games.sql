-- Each game once, seen from neither side.
SELECT game.*,
    count(*) OVER (PARTITION BY uuid) AS copies,
    lower(white.username) AS white_name,
    lower(black.username) AS black_name,
    white.rating AS white_rating,
    black.rating AS black_rating,
    (CASE
        WHEN white.result = 'win' AND black.result IS DISTINCT FROM 'win' THEN 1
        WHEN black.result = 'win' AND white.result IS DISTINCT FROM 'win' THEN 0
        WHEN w.outcome = 'draw' AND b.outcome = 'draw' THEN 0.5
    END)::DOUBLE AS score,
    CASE score WHEN 1 THEN 'white' WHEN 0 THEN 'black' WHEN 0.5 THEN 'draw' ELSE 'other' END AS outcome
FROM cleaned__raw_games AS game
LEFT JOIN result_codes AS w ON w.code = white.result
LEFT JOIN result_codes AS b ON b.code = black.result
WHERE uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY fetched_at DESC, row_id DESC) = 1
