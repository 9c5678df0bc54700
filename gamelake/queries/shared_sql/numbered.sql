-- The cleaned games of $source with a number that sorts them in game order.
SELECT *,
    row_number() OVER (
        ORDER BY date NULLS FIRST, game_id NULLS FIRST, user_rating NULLS FIRST, win_loss, row_id
    ) AS place
FROM $source
