SELECT a.row_id AS first_row_id, b.row_id AS second_row_id, a.uuid AS game_id,
    abs(epoch_us(a.fetched_at) - epoch_us(b.fetched_at)) // 1000000 AS lag_seconds,
    (a.white.rating, a.white.result, a.black.rating, a.black.result)
        IS NOT DISTINCT FROM (b.white.rating, b.white.result, b.black.rating, b.black.result) AS agrees
FROM raw_games AS a
JOIN raw_games AS b ON a.uuid = b.uuid AND a.username <> b.username AND a.row_id < b.row_id
WHERE b.fetched_at BETWEEN a.fetched_at - INTERVAL 7 DAYS AND a.fetched_at + INTERVAL 7 DAYS
