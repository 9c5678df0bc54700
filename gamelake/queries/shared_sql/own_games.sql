-- Each owner's games once, their side found regardless of case.
WITH sided AS (
    SELECT *,
        lower(white.username) = lower(username) AS is_white,
        if(is_white, white, black) AS own,
        if(is_white, black, white) AS other
    FROM cleaned__raw_games
    QUALIFY uuid IS NULL
        OR row_number() OVER (PARTITION BY username, uuid ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT sided.* REPLACE (
        if(is_white, 'white', 'black') AS color_played,
        own.rating AS user_rating,
        other.rating AS opponent_rating,
        own.result AS victory_method,
        coalesce(outcome, 'other') AS win_loss
    ),
    lower(other.username) AS opponent,
    (CASE outcome WHEN 'win' THEN 1 WHEN 'draw' THEN 0.5 WHEN 'loss' THEN 0 END)::DOUBLE AS score
FROM sided LEFT JOIN result_codes ON code = own.result
